-- Catalogue entries whose genre set holds 'Drama'.
WITH c AS (
  SELECT coalesce(title, '') AS name,
         list_sort(list_distinct(CASE
             WHEN genres = '' THEN ['']
             WHEN regexp_replace(genres, '\|+$', '') = '' THEN []::VARCHAR[]
             ELSE string_split(regexp_replace(genres, '\|+$', ''), '|') END)) AS genres
  FROM movies WHERE genres IS NOT NULL)
SELECT name, genres FROM c WHERE list_contains(genres, 'Drama')
