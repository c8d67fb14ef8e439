SELECT src_ip, label2, day, count(*) AS n_flows, count(packets) AS n_measured,
       max(packets) AS max_packets, min(packets) AS min_packets,
       avg(packets) AS avg_packets, stddev_pop(packets) AS std_packets
FROM read_flows
WHERE day IS NOT NULL
GROUP BY ALL
