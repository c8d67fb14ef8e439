SELECT interval_start AS time, count(*) AS n_messages, sum(n_copies - 1)::BIGINT AS n_redelivered,
       coalesce(sum(packets), 0) AS total_packets
FROM (
    SELECT message_id, make_timestamp(epoch_us(received_at) // 2000000 * 2000000) AS interval_start,
           count(*) AS n_copies
    FROM flow_messages
    GROUP BY ALL
)
LEFT JOIN messages USING (message_id)
GROUP BY interval_start
