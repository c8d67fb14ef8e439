SELECT address,
       count(*) FILTER (slot = 1) AS n_first,
       count(*) FILTER (slot = 2) AS n_second,
       count(*) FILTER (slot = 3) AS n_third,
       sum(n)::BIGINT AS total_flows, max(time) AS last_listed
FROM (
    SELECT time, unnest([1, 2, 3]) AS slot, unnest([address1, address2, address3]) AS address,
           unnest([value1, value2, value3]) AS n
    FROM stored_popularity
)
WHERE n > 0
GROUP BY address
