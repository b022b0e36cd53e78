-- Ten best supported movies inside each genre.
WITH g AS (
  SELECT DISTINCT movie_id, unnest(CASE
             WHEN genres = '' THEN ['']
             WHEN regexp_replace(genres, '\|+$', '') = '' THEN []::VARCHAR[]
             ELSE string_split(regexp_replace(genres, '\|+$', ''), '|') END) AS genre
  FROM movies WHERE genres IS NOT NULL),
s AS (SELECT movie_id, avg(rating) AS avg_rating, count(*) AS rating_count FROM ratings
      GROUP BY movie_id HAVING count(*) > 50),
k AS (SELECT g.genre, s.movie_id, s.avg_rating, s.rating_count,
             row_number() OVER (PARTITION BY g.genre ORDER BY s.avg_rating DESC, s.movie_id) AS rank
      FROM (SELECT DISTINCT movie_id, genre FROM g) g JOIN s ON s.movie_id = g.movie_id)
SELECT genre, rank, movie_id, avg_rating, rating_count FROM k WHERE rank <= 10
