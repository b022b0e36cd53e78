-- Per window: post messages, reposts among them and their share.
WITH m AS (SELECT DISTINCT seq, ts, value FROM post_messages),
o AS (SELECT ts, CASE WHEN json_valid(value) AND json_type(CASE WHEN json_valid(value) THEN value ELSE '1' END) = 'OBJECT'
                     THEN value END AS obj FROM m),
p AS (SELECT ts, json_exists(obj, '$.retweeted_status') AS repost FROM o
      WHERE obj IS NOT NULL AND NOT json_exists(obj, '$.delete') AND NOT json_exists(obj, '$.limit')
        AND (json_exists(obj, '$.text') OR json_exists(obj, '$.lang') OR json_exists(obj, '$.entities')))
SELECT make_timestamp(CAST((floor(epoch_us(ts) / 30000000) + 1) * 30000000 AS BIGINT)) AS window_end,
       count(*) AS posts, count(*) FILTER (WHERE repost) AS reposts,
       count(*) FILTER (WHERE repost) / count(*) AS share
FROM p GROUP BY 1
