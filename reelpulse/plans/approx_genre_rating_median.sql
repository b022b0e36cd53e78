-- Median (value at rank ceil(n/2)) of matched ratings per first-listed genre.
WITH p AS (SELECT split_part(m.genres, '|', 1) AS genre, r.rating
           FROM movies m JOIN ratings r ON m.movie_id = r.movie_id
           WHERE m.genres IS NOT NULL),
o AS (SELECT genre, rating, row_number() OVER (PARTITION BY genre ORDER BY rating) AS rn,
             count(*) OVER (PARTITION BY genre) AS rating_count FROM p)
SELECT genre, rating_count, rating AS median_rating FROM o WHERE rn = ceil(rating_count / 2)
