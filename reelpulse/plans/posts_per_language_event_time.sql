-- Kept and late posts per language and creation-time window.
WITH m AS (SELECT DISTINCT seq, ts, value FROM post_messages),
p AS (SELECT seq, ts, CASE WHEN json_type(value, '$.lang') IN ('OBJECT', 'ARRAY') THEN '' ELSE coalesce(value->>'$.lang', '') END AS language,
             try_strptime(value->>'$.created_at', '%a %b %d %H:%M:%S %z %Y') AS created
      FROM m WHERE json_valid(value) AND json_type(value) = 'OBJECT' AND json_type(value, '$.created_at') = 'VARCHAR'),
q AS (SELECT *, max(created) OVER (ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
      FROM p WHERE created IS NOT NULL),
l AS (SELECT language, created, coalesce(created < prior - INTERVAL 10 MINUTE, false) AS late FROM q)
SELECT language, make_timestamp(CAST((floor(epoch_us(created) / 30000000) + 1) * 30000000 AS BIGINT)) AS window_end,
       count(*) FILTER (WHERE NOT late) AS post_count, count(*) FILTER (WHERE late) AS dropped_late
FROM l GROUP BY ALL
