SELECT time, count(prediction) AS n_scored, count(*) - n_scored AS n_skipped,
       count(*) FILTER (prediction = label) AS n_correct,
       100 * n_correct / nullif(n_scored, 0) AS accuracy_pct
FROM deliveries LEFT JOIN (FROM message_scores WHERE is_current) USING (message_id)
GROUP BY time
