-- Catalogue ids on two or more rows, with their number of distinct versions.
SELECT movie_id, count(*) AS row_count,
       count(DISTINCT (coalesce(title, chr(1)) || chr(0) || coalesce(genres, chr(1)))) AS distinct_versions
FROM movies GROUP BY movie_id HAVING count(*) >= 2
