-- Per language and setting line, the interval of its state.
WITH lines AS (SELECT seq, ts, value, string_split(regexp_replace(value, ',+$', ''), ',') AS pieces
               FROM control_lines),
valid AS (SELECT * FROM lines
          WHERE list_bool_and(list_transform(pieces, lambda p: len(string_split(regexp_replace(p, '=+$', ''), '=')) >= 2))),
raw_pairs AS (SELECT seq, ts, unnest(range(len(pieces))) AS pos, unnest(pieces) AS piece FROM valid),
pairs AS (SELECT seq, ts, CAST(pos AS INTEGER) AS pos,
                 string_split(regexp_replace(piece, '=+$', ''), '=')[1] AS language,
                 lower(string_split(regexp_replace(piece, '=+$', ''), '=')[2]) = 'true' AS enabled
          FROM raw_pairs),
s AS (SELECT language, seq, ts, arg_max(enabled, pos) AS enabled FROM pairs GROUP BY ALL)
SELECT language, seq, ts AS valid_from, lead(ts) OVER (PARTITION BY language ORDER BY ts, seq) AS valid_to, enabled FROM s
