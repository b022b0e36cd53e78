-- Switch-offs with the posts between them and the next line that leaves the language on.
WITH m AS (SELECT DISTINCT seq, ts, value FROM post_messages),
posts AS (
  SELECT ts, CASE WHEN json_type(value, '$.lang') IN ('OBJECT', 'ARRAY') THEN '' ELSE coalesce(value->>'$.lang', '') END AS language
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
settings AS (SELECT language, seq, ts, arg_max(enabled, pos) AS enabled FROM pairs GROUP BY ALL),
turns AS (SELECT *, coalesce(lag(enabled) OVER w, false) AS before,
                 (SELECT min((n.ts, n.seq)) FROM settings n WHERE n.language = s.language AND n.enabled AND (n.ts, n.seq) > (s.ts, s.seq)) AS following
          FROM settings s WINDOW w AS (PARTITION BY language ORDER BY ts, seq)),
offs AS (SELECT language, seq, ts AS off_from, following[1] AS off_to FROM turns WHERE before AND NOT enabled)
SELECT language, o.seq, a.operator, off_from, off_to,
       (SELECT count(*) FROM posts p WHERE p.language = o.language AND p.ts >= off_from AND (off_to IS NULL OR p.ts < off_to)) AS blocked_posts
FROM offs o LEFT JOIN control_authors a ON a.seq = o.seq
