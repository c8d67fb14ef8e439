SELECT minute_start, label2,
       count(*) FILTER (NOT late) AS n_on_time, count(*) FILTER (late) AS n_late,
       max(packets) AS max_packets, min(packets) AS min_packets,
       avg(packets) AS avg_packets, stddev_pop(packets) AS std_packets
FROM (
    SELECT make_timestamp(floor(valid_epoch)::BIGINT // 60 * 60000000) AS minute_start, label2,
           micros / 1e6 - epoch > 600 AS late, CASE WHEN NOT late THEN packets END AS packets
    FROM deliveries
    WHERE valid_epoch IS NOT NULL
)
GROUP BY ALL
