SELECT src_ip, count(*) AS n_scored, count(*) FILTER (prediction = 1) AS n_flagged,
       100 * n_flagged / n_scored AS flagged_pct,
       sum(features[2]) FILTER (prediction = 1) AS flagged_packets,
       count(DISTINCT dst_ip) FILTER (prediction = 1) AS n_destinations,
       floor(min(valid_epoch) FILTER (prediction = 1))::BIGINT AS first_epoch,
       floor(max(valid_epoch) FILTER (prediction = 1))::BIGINT AS last_epoch
FROM scored_flows
WHERE is_current
GROUP BY src_ip
HAVING n_flagged > 0
