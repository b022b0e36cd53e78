-- Distinct catalogued movies per genre.
WITH g AS (
  SELECT movie_id, unnest(CASE
             WHEN genres = '' THEN ['']
             WHEN regexp_replace(genres, '\|+$', '') = '' THEN []::VARCHAR[]
             ELSE string_split(regexp_replace(genres, '\|+$', ''), '|') END) AS genre
  FROM movies WHERE genres IS NOT NULL)
SELECT genre, count(DISTINCT movie_id) AS movie_count FROM g GROUP BY genre
