SELECT time, count(*) AS n_scored, first_label,
       100 * avg((prediction = (label != first_label)::INT)::INT) AS indexed_accuracy_pct,
       100 * avg((prediction = label)::INT) AS accuracy_pct
FROM (
    SELECT *, (avg(label) OVER (PARTITION BY time) > 0.5)::INT AS first_label
    FROM deliveries JOIN message_scores USING (message_id)
    WHERE is_current
)
GROUP BY time, first_label
