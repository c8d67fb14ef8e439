SELECT src_ip, received_at AS first_seen, message_id AS first_message_id, dst_ip AS first_dst_ip,
       count(*) OVER (PARTITION BY src_ip) AS n_messages
FROM messages ANTI JOIN flows USING (src_ip)
WHERE src_ip IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY src_ip ORDER BY received_at, message_id) = 1
