WITH moments AS (
    SELECT origin, position, count(*) AS n, avg(value) AS mean, stddev_pop(value) AS std
    FROM (
        SELECT origin, unnest(range(1, 77)) AS position, unnest(features) AS value
        FROM (FROM read_flows UNION ALL BY NAME FROM deliveries)
        WHERE usable
    )
    GROUP BY ALL
)
SELECT feature, coalesce(b.n, 0) AS n_baseline, coalesce(l.n, 0) AS n_live,
       b.mean AS baseline_mean, b.std AS baseline_std, l.mean AS live_mean, l.std AS live_std,
       (l.mean - b.mean) / nullif(b.std, 0) AS mean_shift
FROM feature_list f
LEFT JOIN moments b ON b.position = f.position AND b.origin = 'flow'
LEFT JOIN moments l ON l.position = f.position AND l.origin = 'message'
