-- Mean of every matched rating per first-listed genre, lowest first.
SELECT split_part(m.genres, '|', 1) AS genre, avg(r.rating) AS avg_rating
FROM movies m JOIN ratings r ON m.movie_id = r.movie_id
WHERE m.genres IS NOT NULL
GROUP BY 1 ORDER BY avg_rating, genre
