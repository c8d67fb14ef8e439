WITH marked AS (
    SELECT *, micros - lag(micros) OVER (PARTITION BY src_ip ORDER BY micros) > 30000000 AS opens
    FROM deliveries
    WHERE src_ip IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY src_ip ORDER BY micros) AS session_no
    FROM marked
)
SELECT src_ip, min(received_at) AS started_at, max(received_at) AS ended_at,
       count(*) AS n_messages, coalesce(sum(packets), 0) AS total_packets
FROM numbered
GROUP BY src_ip, session_no
