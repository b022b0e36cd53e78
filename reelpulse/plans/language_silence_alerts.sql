-- Stretches of posts per language that end with a minute without one.
WITH m AS (SELECT DISTINCT seq, ts, value FROM post_messages),
posts AS (
  SELECT seq, ts, CASE WHEN json_type(value, '$.lang') IN ('OBJECT', 'ARRAY') THEN '' ELSE coalesce(value->>'$.lang', '') END AS language
  FROM m WHERE json_valid(value) AND json_type(value) = 'OBJECT'),
marked AS (
  SELECT *, coalesce(ts - lag(ts) OVER w >= INTERVAL 60 SECONDS, true) AS opens FROM posts
  WINDOW w AS (PARTITION BY language ORDER BY ts, seq)),
numbered AS (
  SELECT *, sum(CAST(opens AS INTEGER)) OVER (PARTITION BY language ORDER BY ts, seq) AS stretch FROM marked)
SELECT language, max(ts) AS last_post_at, max(ts) + INTERVAL 60 SECONDS AS alert_at, min(ts) AS active_from, count(*) AS post_count
FROM numbered GROUP BY language, stretch
