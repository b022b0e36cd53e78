WITH posts AS (
  SELECT DISTINCT seq, ts, (value->>'$.user.id')::BIGINT AS user_id,
         CASE WHEN json_type(value, '$.user.screen_name') = 'VARCHAR' THEN value->>'$.user.screen_name' ELSE '' END AS name
  FROM post_messages
  WHERE CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' AND json_type(value, '$.user.id') IN ('UBIGINT', 'BIGINT')
                                         AND try_cast(value->>'$.user.id' AS BIGINT) IS NOT NULL ELSE false END
)
SELECT user_id, time_bucket(INTERVAL 30 SECONDS, ts) + INTERVAL 30 SECONDS AS window_end,
       arg_max(name, (ts, seq)) AS screen_name, count(*) AS post_count
FROM posts GROUP BY 1, 2
