-- Unrated movies by their highest similarity to a liked one.
WITH current_rows AS (
  SELECT user_id, movie_id, arg_max(rating, (t, CASE WHEN isnan(rating) THEN -1e300 ELSE rating END)) AS rating, nullif(max(t), -1) AS rated_at
  FROM (SELECT *, CASE WHEN regexp_full_match(rated_at, '[0-9]+') AND try_cast(rated_at AS HUGEINT) <= 253402300799
                       THEN CAST(rated_at AS BIGINT) ELSE -1 END AS t FROM ratings WHERE user_id IS NOT NULL)
  GROUP BY user_id, movie_id),
likes AS (SELECT user_id, movie_id FROM current_rows WHERE rating >= 4.0 AND NOT isnan(rating)),
known AS (SELECT movie_id FROM ratings GROUP BY movie_id HAVING count(*) > 50),
l AS (SELECT * FROM likes WHERE movie_id IN (FROM known)),
sizes AS (SELECT movie_id, count(*) AS n FROM l GROUP BY movie_id),
pairs AS (SELECT a.movie_id, b.movie_id AS similar_id, count(*) AS common_likers
          FROM l a JOIN l b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id GROUP BY ALL),
scored AS (SELECT p.*, common_likers / (s.n + t.n - common_likers) AS similarity
           FROM pairs p JOIN sizes s ON s.movie_id = p.movie_id JOIN sizes t ON t.movie_id = p.similar_id),
near AS (SELECT movie_id, similar_id, CAST(row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, similar_id) AS INTEGER) AS rank,
                common_likers, similarity FROM scored QUALIFY rank <= 10),
offers AS (
  SELECT l.user_id, n.similar_id AS movie_id, max(n.similarity) AS score, arg_min(l.movie_id, (-n.similarity, l.movie_id)) AS because_of
  FROM likes l JOIN near n ON n.movie_id = l.movie_id
  WHERE (l.user_id, n.similar_id) NOT IN (SELECT (user_id, movie_id) FROM current_rows) GROUP BY l.user_id, n.similar_id),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id) AS INTEGER) AS rank FROM offers QUALIFY rank <= 10)
SELECT user_id, movie_id, rank, (SELECT min(title) FROM movies m WHERE m.movie_id = r.movie_id) AS title, score, because_of FROM ranked r
