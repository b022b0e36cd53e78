-- Seqs carried by two or more rows.
SELECT seq, min(ts) AS ts, count(*) AS copies FROM post_messages GROUP BY seq HAVING count(*) >= 2
