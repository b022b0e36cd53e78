-- Each language's share of posts per window.
WITH m AS (SELECT DISTINCT seq, ts, value FROM post_messages),
posts AS (
  SELECT seq, ts,
         CASE WHEN json_type(value, '$.lang') IN ('OBJECT', 'ARRAY') THEN '' ELSE coalesce(value->>'$.lang', '') END AS language,
         CASE WHEN json_type(value, '$.text') IN ('OBJECT', 'ARRAY') THEN '' ELSE coalesce(value->>'$.text', '') END AS text,
         coalesce(list_filter(list_transform(json_extract(value, '$.entities.hashtags[*]'),
                    lambda e: CASE WHEN json_type(e, '$.text') = 'VARCHAR' THEN json_extract_string(e, '$.text') END),
                  lambda x: x IS NOT NULL), []::VARCHAR[]) AS tags
  FROM m WHERE json_valid(value) AND json_type(value) = 'OBJECT'),
c AS (SELECT language, make_timestamp(CAST((floor(epoch_us(ts) / 30000000) + 1) * 30000000 AS BIGINT)) AS window_end, count(*) AS post_count FROM posts GROUP BY ALL)
SELECT language, window_end, post_count, sum(post_count) OVER (PARTITION BY window_end) AS window_posts,
       post_count / sum(post_count) OVER (PARTITION BY window_end) AS share FROM c
