-- Catalogue rows failing a check, with the first failing reason.
SELECT movie_id, title, genres,
  CASE WHEN genres IS NULL THEN 'no_genres'
       WHEN title IS NULL THEN 'no_title'
       WHEN genres = '' THEN 'empty_genres'
       WHEN regexp_replace(genres, '\|+$', '') = '' THEN 'empty_genres'
       WHEN list_contains(string_split(regexp_replace(genres, '\|+$', ''), '|'), '') THEN 'empty_genres'
  END AS reason
FROM movies WHERE reason IS NOT NULL
