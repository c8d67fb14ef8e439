-- The rank-sum form of the share of positive and negative pairs that are in the right order.
SELECT model_id,
       count(*) FILTER (label = 1) AS n_positive,
       count(*) FILTER (label = 0) AS n_negative,
       (sum(mid_rank) FILTER (label = 1) - n_positive * (n_positive + 1) / 2)
           / nullif(n_positive * n_negative, 0) AS roc_area
FROM saved_models
LEFT JOIN (
    SELECT model_id, label, (rank() OVER by_margin + count(*) OVER by_margin) / 2 AS mid_rank
    FROM scored_flows
    WINDOW by_margin AS (PARTITION BY model_id ORDER BY margin)
) USING (model_id)
GROUP BY model_id
