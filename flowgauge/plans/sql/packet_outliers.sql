SELECT flow_id, src_ip, packets, avg_packets, std_packets,
       (packets - avg_packets) / std_packets AS z_score
FROM read_flows
JOIN (
    SELECT src_ip, avg(packets) AS avg_packets, stddev_pop(packets) AS std_packets
    FROM read_flows
    GROUP BY src_ip
    HAVING max(packets) > min(packets)
) USING (src_ip)
WHERE round(z_score, 6) > 3
