-- Ten best means among movies with more than 50 ratings, titled after the cut.
WITH s AS (SELECT movie_id, avg(rating) AS avg_rating FROM ratings
           GROUP BY movie_id HAVING count(*) > 50
           ORDER BY avg_rating DESC, movie_id LIMIT 10)
SELECT s.movie_id, m.title, s.avg_rating
FROM s JOIN movies m ON m.movie_id = s.movie_id AND m.title IS NOT NULL
ORDER BY avg_rating DESC, movie_id, title
