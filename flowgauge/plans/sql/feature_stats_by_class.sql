SELECT feature, label, count(value) AS n_values, max(value) AS max_value, min(value) AS min_value,
       avg(value) AS avg_value, stddev_pop(value) AS std_value
FROM (SELECT label, unnest(range(1, 77)) AS position, unnest(features) AS value FROM read_flows)
JOIN feature_list USING (position)
GROUP BY ALL
