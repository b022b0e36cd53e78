-- Movies carrying each unordered pair of distinct genres.
WITH g AS (
  SELECT DISTINCT movie_id, unnest(CASE
             WHEN genres = '' THEN ['']
             WHEN regexp_replace(genres, '\|+$', '') = '' THEN []::VARCHAR[]
             ELSE string_split(regexp_replace(genres, '\|+$', ''), '|') END) AS genre
  FROM movies WHERE genres IS NOT NULL),
d AS (SELECT DISTINCT movie_id, genre FROM g)
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS movie_count
FROM d a JOIN d b ON a.movie_id = b.movie_id AND a.genre < b.genre
GROUP BY 1, 2
