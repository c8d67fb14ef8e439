SELECT flow_id, 81 AS n_keys,
       (81 - list_count([src_ip, dst_ip, label1, label2]) - list_count([epoch])
           - len([x FOR x IN feature_numbers IF isfinite(x)]))::INT AS n_nulls,
       src_ip, dst_ip, epoch AS flow_time, packets AS total_fwd_packet,
       CASE WHEN isfinite(feature_numbers[14]) THEN feature_numbers[14] END AS flow_bytes_s,
       label1, label2
FROM read_flows
