-- Catalogue rows with genres present, title null as '', sorted distinct genre set.
SELECT movie_id, coalesce(title, '') AS name,
       list_sort(list_distinct(CASE
           WHEN genres = '' THEN ['']
           WHEN regexp_replace(genres, '\|+$', '') = '' THEN []::VARCHAR[]
           ELSE string_split(regexp_replace(genres, '\|+$', ''), '|') END)) AS genres
FROM movies WHERE genres IS NOT NULL
