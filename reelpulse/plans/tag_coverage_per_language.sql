-- Posts, tagged posts and occurrences per language.
WITH m AS (SELECT DISTINCT seq, ts, value FROM post_messages),
posts AS (
  SELECT seq, ts,
         CASE WHEN json_type(value, '$.lang') IN ('OBJECT', 'ARRAY') THEN '' ELSE coalesce(value->>'$.lang', '') END AS language,
         CASE WHEN json_type(value, '$.text') IN ('OBJECT', 'ARRAY') THEN '' ELSE coalesce(value->>'$.text', '') END AS text,
         coalesce(list_filter(list_transform(json_extract(value, '$.entities.hashtags[*]'),
                    lambda e: CASE WHEN json_type(e, '$.text') = 'VARCHAR' THEN json_extract_string(e, '$.text') END),
                  lambda x: x IS NOT NULL), []::VARCHAR[]) AS tags
  FROM m WHERE json_valid(value) AND json_type(value) = 'OBJECT')
SELECT language, count(*) AS posts, count(*) FILTER (WHERE len(tags) > 0) AS tagged_posts,
       sum(len(tags)) AS tag_occurrences FROM posts GROUP BY language
