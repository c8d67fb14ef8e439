SELECT request_id, start_epoch IS NOT NULL AND end_epoch IS NOT NULL AS dates_ok,
       count(flow_id) AS n_flows,
       max(packets) AS max_packets, min(packets) AS min_packets,
       avg(packets) AS avg_packets, stddev_pop(packets) AS std_packets
FROM dated_requests
LEFT JOIN read_flows
       ON src_ip = ip_address AND label2 = traffic_type AND epoch BETWEEN start_epoch AND end_epoch
GROUP BY ALL
