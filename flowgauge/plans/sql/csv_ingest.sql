SELECT line_id, status, fields[1] AS src_ip, fields[2] AS dst_ip, fields[3] AS flow_time,
       fields[5] AS total_fwd_packet, fields[80] AS label1, fields[81] AS label2,
       coalesce(list_count(fields[:81]), 0)::INT AS n_filled
FROM split_lines
WHERE status != 'skipped'
