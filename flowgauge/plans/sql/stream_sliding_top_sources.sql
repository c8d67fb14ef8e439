SELECT window_start,
       row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, src_ip NULLS FIRST)::INT
           AS position,
       src_ip, count(*) AS n_messages
FROM (
    SELECT make_timestamp((micros // 10000000 - unnest(range(6))) * 10000000) AS window_start,
           src_ip
    FROM deliveries
)
GROUP BY window_start, src_ip
QUALIFY position <= 3
