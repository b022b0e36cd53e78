-- Ten best supported movies per band int(mean) % 5.
WITH s AS (SELECT movie_id, avg(rating) AS avg_rating FROM ratings
           GROUP BY movie_id HAVING count(*) > 50),
     b AS (SELECT (CAST(trunc(avg_rating) AS INTEGER) % 5) AS band, movie_id, avg_rating,
                  row_number() OVER (PARTITION BY CAST(trunc(avg_rating) AS INTEGER) % 5
                                     ORDER BY avg_rating DESC, movie_id) AS rank
           FROM s)
SELECT band, rank, movie_id, avg_rating FROM b WHERE rank <= 10
