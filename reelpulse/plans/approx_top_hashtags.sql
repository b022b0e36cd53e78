-- Tags with at least 0.001 of all occurrences (exact counts).
WITH m AS (SELECT DISTINCT seq, ts, value FROM post_messages),
posts AS (
  SELECT seq, ts,
         CASE WHEN json_type(value, '$.lang') IN ('OBJECT', 'ARRAY') THEN '' ELSE coalesce(value->>'$.lang', '') END AS language,
         CASE WHEN json_type(value, '$.text') IN ('OBJECT', 'ARRAY') THEN '' ELSE coalesce(value->>'$.text', '') END AS text,
         coalesce(list_filter(list_transform(json_extract(value, '$.entities.hashtags[*]'),
                    lambda e: CASE WHEN json_type(e, '$.text') = 'VARCHAR' THEN json_extract_string(e, '$.text') END),
                  lambda x: x IS NOT NULL), []::VARCHAR[]) AS tags
  FROM m WHERE json_valid(value) AND json_type(value) = 'OBJECT'),
occ AS (SELECT seq, ts, language, unnest(tags) AS tag FROM posts),
c AS (SELECT tag, count(*) AS approx_count FROM occ GROUP BY tag)
SELECT tag, approx_count FROM c WHERE approx_count >= 0.001 * (SELECT sum(approx_count) FROM c)
