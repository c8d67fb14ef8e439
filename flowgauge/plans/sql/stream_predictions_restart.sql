SELECT message_id, received_at, label, probability, prediction
FROM messages JOIN message_scores USING (message_id)
WHERE is_current
