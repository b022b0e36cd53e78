-- Ratings whose movie id has no catalogue row, per movie id.
SELECT movie_id, count(*) AS rating_count, avg(rating) AS avg_rating
FROM ratings WHERE movie_id NOT IN (SELECT movie_id FROM movies WHERE movie_id IS NOT NULL)
GROUP BY movie_id
