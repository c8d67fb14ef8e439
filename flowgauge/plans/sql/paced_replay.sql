SELECT row_number() OVER (ORDER BY flow_id) AS n_sent, count(*) OVER () AS n_total,
       flow_id AS last_flow_id, 10 * (n_sent - 1) AS due_ms
FROM flows
QUALIFY n_sent % 100 = 0
