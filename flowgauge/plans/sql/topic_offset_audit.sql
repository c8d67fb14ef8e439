SELECT shard_id, count(*) AS n_rows,
       min(shard_offset) AS first_offset, max(shard_offset) AS last_offset,
       count(*) - count(DISTINCT shard_offset) AS n_repeated,
       last_offset - first_offset - count(DISTINCT shard_offset) + 1 AS n_missing,
       count(*) FILTER (step > 1) AS n_gaps,
       greatest(max(step) - 1, 0) AS longest_gap
FROM (
    SELECT shard_id, shard_offset,
           shard_offset - lag(shard_offset) OVER (PARTITION BY shard_id ORDER BY shard_offset)
               AS step
    FROM flow_messages
)
GROUP BY shard_id
