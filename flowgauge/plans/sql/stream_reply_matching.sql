SELECT m.message_id, m.src_ip, m.dst_ip,
       r.message_id AS reply_message_id, (r.micros - m.micros) // 1000 AS delay_ms
FROM messages m
LEFT JOIN messages r
       ON r.src_ip = m.dst_ip AND r.dst_ip = m.src_ip
      AND r.micros > m.micros AND r.micros <= m.micros + 10000000
WHERE m.src_ip != m.dst_ip
QUALIFY row_number() OVER (PARTITION BY m.message_id ORDER BY r.micros, r.message_id) = 1
