SELECT src_ip, count(*) AS n_messages,
       min(received_at) AS first_seen, max(received_at) AS last_seen,
       max(packets) AS max_packets, min(packets) AS min_packets,
       avg(packets) AS avg_packets, stddev_pop(packets) AS std_packets
FROM deliveries
GROUP BY src_ip
