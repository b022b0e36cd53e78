-- Mean rating per genre where every genre of a catalogue row counts.
WITH c AS (
  SELECT movie_id, unnest(list_distinct(CASE
             WHEN genres = '' THEN ['']
             WHEN regexp_replace(genres, '\|+$', '') = '' THEN []::VARCHAR[]
             ELSE string_split(regexp_replace(genres, '\|+$', ''), '|') END)) AS genre
  FROM movies WHERE genres IS NOT NULL)
SELECT c.genre, count(*) AS rating_count, avg(r.rating) AS avg_rating
FROM c JOIN ratings r ON r.movie_id = c.movie_id GROUP BY c.genre
