SELECT '10.152.152.11' AS ip_address, count(*) AS n_flows,
       max(packets) AS max_packets, min(packets) AS min_packets,
       avg(packets) AS avg_packets, stddev_pop(packets) AS std_packets
FROM read_flows
WHERE src_ip = '10.152.152.11' AND label2 = 'P2P' AND epoch BETWEEN 1456185600 AND 1456272000
