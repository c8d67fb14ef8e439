SELECT least(floor(10 * probability) + 1, 10)::INT AS band, count(*) AS n_scored,
       100 * avg(probability) AS predicted_pct, 100 * avg(label) AS observed_pct
FROM scored_flows
WHERE is_current
GROUP BY band
