-- Rating rows per distinct rating value.
SELECT rating, count(*) AS rating_count FROM ratings GROUP BY rating
