WITH numbered AS (
    SELECT *, sum(1 - prediction) OVER (PARTITION BY src_ip ORDER BY received_at, message_id) AS run
    FROM messages JOIN message_scores USING (message_id)
    WHERE is_current AND src_ip IS NOT NULL
)
SELECT first(message_id ORDER BY received_at, message_id) AS first_message_id, src_ip,
       min(received_at) AS started_at, list(received_at ORDER BY received_at)[3] AS raised_at,
       max(received_at) AS ended_at, count(*) AS n_messages
FROM numbered
WHERE prediction = 1
GROUP BY src_ip, run
HAVING count(*) >= 3
