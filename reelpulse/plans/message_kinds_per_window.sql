-- Messages per kind and 30-second window.
WITH m AS (SELECT DISTINCT seq, ts, value FROM post_messages),
o AS (SELECT ts, CASE WHEN json_valid(value) AND json_type(CASE WHEN json_valid(value) THEN value ELSE '1' END) = 'OBJECT'
                     THEN value END AS obj FROM m),
k AS (SELECT ts, CASE
        WHEN obj IS NULL THEN 'malformed'
        WHEN json_exists(obj, '$.delete') THEN 'delete'
        WHEN json_exists(obj, '$.limit') THEN 'limit'
        WHEN json_exists(obj, '$.text') OR json_exists(obj, '$.lang') OR json_exists(obj, '$.entities') THEN 'post'
        ELSE 'other' END AS kind FROM o)
SELECT make_timestamp(CAST((floor(epoch_us(ts) / 30000000) + 1) * 30000000 AS BIGINT)) AS window_end, kind, count(*) AS message_count FROM k GROUP BY ALL
