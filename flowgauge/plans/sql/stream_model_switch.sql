WITH in_force AS (
    SELECT message_id, model_id, prediction
    FROM messages JOIN message_scores USING (message_id)
    WHERE saved_micros <= micros
    QUALIFY 1 = rank() OVER (PARTITION BY message_id ORDER BY saved_micros DESC, model_id DESC)
),
per_minute AS (
    SELECT model_id, date_trunc('minute', received_at) AS minute_start,
           count(*) AS n_scored, count(*) FILTER (prediction = label) AS n_correct
    FROM deliveries JOIN in_force USING (message_id)
    GROUP BY ALL
)
SELECT *, 100 * sum(n_correct) OVER so_far / sum(n_scored) OVER so_far AS running_accuracy_pct
FROM per_minute
WINDOW so_far AS (PARTITION BY model_id ORDER BY minute_start)
