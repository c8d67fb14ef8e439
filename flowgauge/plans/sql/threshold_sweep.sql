SELECT threshold_pct,
       count(*) FILTER (label = 1 AND probability > threshold_pct / 100) AS tp,
       count(*) FILTER (label = 0 AND probability > threshold_pct / 100) AS fp,
       count(*) FILTER (label = 0) - fp AS tn,
       count(*) FILTER (label = 1) - tp AS fn,
       100 * tp / nullif(tp + fp, 0) AS precision_pct,
       100 * tp / nullif(tp + fn, 0) AS recall_pct
FROM (SELECT unnest(range(1, 100))::INT AS threshold_pct)
LEFT JOIN scored_flows ON is_current
GROUP BY threshold_pct
