SELECT src_ip,
       row_number() OVER (PARTITION BY src_ip ORDER BY count(*) DESC, dst_ip)::INT AS position,
       dst_ip, count(*) AS n_flows,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY src_ip) AS share_pct,
       coalesce(sum(packets), 0) AS total_packets
FROM read_flows
WHERE src_ip IS NOT NULL AND dst_ip IS NOT NULL
GROUP BY src_ip, dst_ip
QUALIFY position <= 3
