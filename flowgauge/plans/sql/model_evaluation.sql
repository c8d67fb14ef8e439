SELECT model_id,
       count(*) FILTER (label = 1 AND prediction = 1) AS tp,
       count(*) FILTER (label = 0 AND prediction = 1) AS fp,
       count(*) FILTER (label = 0 AND prediction = 0) AS tn,
       count(*) FILTER (label = 1 AND prediction = 0) AS fn,
       100 * (tp + tn) / nullif(count(flow_id), 0) AS accuracy_pct,
       (tp / nullif(tp + fn, 0) + tn / nullif(tn + fp, 0)) / 2 AS hard_auc
FROM saved_models LEFT JOIN scored_flows USING (model_id)
GROUP BY model_id
