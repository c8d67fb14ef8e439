SELECT ['type_label', 'type', 'label', 'all'][grouping(label2, label) + 1] AS grain,
       label2, label, count(*) AS n_flows, count(DISTINCT src_ip) AS n_sources,
       max(packets) AS max_packets, min(packets) AS min_packets,
       avg(packets) AS avg_packets, stddev_pop(packets) AS std_packets
FROM read_flows
GROUP BY CUBE (label2, label)
