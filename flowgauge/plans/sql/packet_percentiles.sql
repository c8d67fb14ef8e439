SELECT src_ip, len(sorted) AS n_values,
       sorted[(50 * n_values + 99) // 100] AS p50,
       sorted[(95 * n_values + 99) // 100] AS p95,
       sorted[(99 * n_values + 99) // 100] AS p99
FROM (
    SELECT src_ip, list(packets ORDER BY packets) AS sorted
    FROM read_flows
    WHERE packets IS NOT NULL
    GROUP BY src_ip
)
