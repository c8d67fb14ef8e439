WITH counts AS (
    SELECT label2, make_timestamp(floor(valid_epoch)::BIGINT // 3600 * 3600000000) AS hour_start,
           src_ip, count(*) AS n
    FROM read_flows
    WHERE valid_epoch IS NOT NULL
    GROUP BY ALL
),
ranked AS (
    SELECT label2, hour_start, sum(n)::BIGINT AS n_flows,
           list(src_ip ORDER BY n DESC, src_ip NULLS FIRST) || ['', ''] AS addresses,
           list(n ORDER BY n DESC) || [0, 0] AS counts
    FROM counts
    GROUP BY ALL
)
SELECT label2, hour_start, n_flows,
       addresses[1] AS address1, addresses[2] AS address2, addresses[3] AS address3,
       counts[1] AS value1, counts[2] AS value2, counts[3] AS value3
FROM ranked
