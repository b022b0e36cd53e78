-- Rating lines occurring more than once exactly, nulls equal.
SELECT user_id, movie_id, rating, rated_at, count(*) AS copies
FROM ratings GROUP BY ALL HAVING count(*) >= 2
