SELECT CASE WHEN regexp_full_match(rated_at, '[0-9]+') AND try_cast(rated_at AS HUGEINT) <= 253402300799
            THEN year(make_timestamp(try_cast(rated_at AS BIGINT) * 1000000))::INTEGER END AS year,
       count(*) AS rating_count
FROM ratings GROUP BY 1
