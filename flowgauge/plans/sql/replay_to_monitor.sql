WITH paced AS (
    SELECT (row_number() OVER (ORDER BY flow_id) - 1) // 200 AS interval_no, src_ip, packets
    FROM read_flows
),
ranked AS (
    SELECT interval_no, sum(n)::INT AS n_messages,
           list(src_ip ORDER BY n DESC, src_ip NULLS FIRST) || ['', ''] AS addresses,
           list(n ORDER BY n DESC) || [0, 0] AS counts
    FROM (SELECT interval_no, src_ip, count(*)::INT AS n FROM paced GROUP BY ALL)
    GROUP BY ALL
),
tracked AS (
    SELECT interval_no, max(packets)::VARCHAR::FLOAT AS max, min(packets)::VARCHAR::FLOAT AS min,
           avg(packets)::VARCHAR::FLOAT AS avg, stddev_pop(packets)::VARCHAR::FLOAT AS std
    FROM paced
    WHERE src_ip = '10.152.152.11'
    GROUP BY ALL
)
SELECT interval_no, n_messages,
       addresses[1] AS address1, addresses[2] AS address2, addresses[3] AS address3,
       counts[1] AS value1, counts[2] AS value2, counts[3] AS value3, max, min, avg, std
FROM ranked LEFT JOIN tracked USING (interval_no)
