SELECT time, src_ip AS ip_address, count(*) AS n_messages,
       max(packets) AS max_packets, min(packets) AS min_packets,
       avg(packets) AS avg_packets, stddev_pop(packets) AS std_packets
FROM deliveries
WHERE src_ip IN (SELECT ip_address FROM report_requests)
GROUP BY ALL
