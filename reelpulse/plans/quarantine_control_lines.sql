-- Control lines with a piece lacking key or flag.
WITH lines AS (SELECT seq, ts, value, string_split(regexp_replace(value, ',+$', ''), ',') AS pieces
               FROM control_lines)
SELECT seq, ts, value FROM lines
WHERE NOT list_bool_and(list_transform(pieces, lambda p: len(string_split(regexp_replace(p, '=+$', ''), '=')) >= 2))
