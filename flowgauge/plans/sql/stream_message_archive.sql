SELECT message_id, CASE WHEN id IS NULL THEN 'rejected' ELSE 'decoded' END AS status,
       src_ip, dst_ip, epoch AS flow_time,
       features[2]::FLOAT AS total_fwd_packet, features[14]::FLOAT AS flow_bytes_s,
       label1, label2, coalesce(list_count(features), 0)::INT AS n_features
FROM flow_messages LEFT JOIN messages USING (message_id)
