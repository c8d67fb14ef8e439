SELECT label2, day, count(*) AS n_scored,
       count(*) FILTER (label = 1 AND prediction = 0) AS n_missed,
       count(*) FILTER (label = 0 AND prediction = 1) AS n_false_alarms,
       100 * avg((label = prediction)::INT) AS accuracy_pct
FROM scored_flows
WHERE is_current
GROUP BY ALL
