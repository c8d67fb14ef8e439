SELECT flow_id, src_ip, count(*) OVER last_hour AS n_flows,
       avg(packets) OVER last_hour AS avg_packets, max(packets) OVER last_hour AS max_packets
FROM read_flows
WHERE valid_epoch IS NOT NULL AND src_ip IS NOT NULL
WINDOW last_hour AS (PARTITION BY src_ip ORDER BY epoch RANGE 3600 PRECEDING)
