-- Admitted and blocked posts per language.
WITH m AS (SELECT DISTINCT seq, ts, value FROM post_messages),
posts AS (
  SELECT seq, ts,
         CASE WHEN json_type(value, '$.lang') IN ('OBJECT', 'ARRAY') THEN '' ELSE coalesce(value->>'$.lang', '') END AS language,
         CASE WHEN json_type(value, '$.text') IN ('OBJECT', 'ARRAY') THEN '' ELSE coalesce(value->>'$.text', '') END AS text,
         coalesce(list_filter(list_transform(json_extract(value, '$.entities.hashtags[*]'),
                    lambda e: CASE WHEN json_type(e, '$.text') = 'VARCHAR' THEN json_extract_string(e, '$.text') END),
                  lambda x: x IS NOT NULL), []::VARCHAR[]) AS tags
  FROM m WHERE json_valid(value) AND json_type(value) = 'OBJECT'),
lines AS (SELECT seq, ts, value, string_split(regexp_replace(value, ',+$', ''), ',') AS pieces
               FROM control_lines),
valid AS (SELECT * FROM lines
          WHERE list_bool_and(list_transform(pieces, lambda p: len(string_split(regexp_replace(p, '=+$', ''), '=')) >= 2))),
raw_pairs AS (SELECT seq, ts, unnest(range(len(pieces))) AS pos, unnest(pieces) AS piece FROM valid),
pairs AS (SELECT seq, ts, CAST(pos AS INTEGER) AS pos,
                 string_split(regexp_replace(piece, '=+$', ''), '=')[1] AS language,
                 lower(string_split(regexp_replace(piece, '=+$', ''), '=')[2]) = 'true' AS enabled
          FROM raw_pairs),
settings AS (SELECT language, ts, arg_max(enabled, seq * 100000 + pos) AS enabled
             FROM pairs GROUP BY language, ts),
marked AS (SELECT p.*, coalesce(s.enabled, false) AS admitted
           FROM posts p ASOF LEFT JOIN settings s ON p.language = s.language AND s.ts <= p.ts)
SELECT language, count(*) FILTER (WHERE admitted) AS admitted_posts, count(*) FILTER (WHERE NOT admitted) AS blocked_posts
FROM marked GROUP BY language
