SELECT src_ip, count(*) AS n_flows,
       max(packets) AS max_packets, min(packets) AS min_packets,
       avg(packets) AS avg_packets, stddev_pop(packets) AS std_packets,
       CASE WHEN bool_and(origin = 'flow') THEN 'kept'
            WHEN bool_and(origin = 'line') THEN 'inserted'
            ELSE 'updated' END AS action
FROM records
WHERE origin IN ('flow', 'line')
GROUP BY src_ip
