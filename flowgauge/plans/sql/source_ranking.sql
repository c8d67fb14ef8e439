SELECT src_ip, count(*) AS n_flows, row_number() OVER ranking AS position,
       100 * sum(count(*)) OVER ranking / sum(count(*)) OVER () AS cumulative_pct
FROM flows
GROUP BY src_ip
WINDOW ranking AS (ORDER BY count(*) DESC, src_ip NULLS FIRST)
