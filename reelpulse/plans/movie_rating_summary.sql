-- Count, mean and support flag per rated movie.
SELECT movie_id, count(*) AS rating_count, avg(rating) AS avg_rating, count(*) > 50 AS supported
FROM ratings GROUP BY movie_id
