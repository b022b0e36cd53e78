-- The latest rating of every user and movie.
WITH current_rows AS (
  SELECT user_id, movie_id, arg_max(rating, (t, CASE WHEN isnan(rating) THEN -1e300 ELSE rating END)) AS rating, nullif(max(t), -1) AS rated_at
  FROM (SELECT *, CASE WHEN regexp_full_match(rated_at, '[0-9]+') AND try_cast(rated_at AS HUGEINT) <= 253402300799
                       THEN CAST(rated_at AS BIGINT) ELSE -1 END AS t FROM ratings WHERE user_id IS NOT NULL)
  GROUP BY user_id, movie_id)
SELECT user_id, movie_id, rating, rated_at FROM current_rows
