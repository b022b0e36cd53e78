-- Mean rating per release year taken from a trailing (YYYY) in catalogue titles.
WITH m AS (SELECT movie_id, CAST(regexp_extract(title, '\((\d{4})\)\s*$', 1) AS INTEGER) AS release_year
           FROM movies WHERE title IS NOT NULL AND regexp_matches(title, '\(\d{4}\)\s*$'))
SELECT m.release_year, count(DISTINCT m.movie_id) AS movie_count, count(*) AS rating_count, avg(r.rating) AS avg_rating
FROM m JOIN ratings r ON r.movie_id = m.movie_id GROUP BY m.release_year
