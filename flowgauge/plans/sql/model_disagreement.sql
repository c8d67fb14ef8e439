WITH successions AS (
    SELECT model_id, lag(model_id) OVER (ORDER BY model_id) AS previous_model_id
    FROM saved_models
    QUALIFY previous_model_id IS NOT NULL
)
SELECT s.model_id, s.previous_model_id, count(newer.flow_id) AS n_scored,
       count(*) FILTER (older.prediction = 0 AND newer.prediction = 1) AS n_newly_flagged,
       count(*) FILTER (older.prediction = 1 AND newer.prediction = 0) AS n_newly_cleared,
       count(*) FILTER (older.prediction != older.label AND newer.prediction = newer.label)
           AS n_fixed,
       count(*) FILTER (older.prediction = older.label AND newer.prediction != newer.label)
           AS n_broken
FROM successions s
LEFT JOIN scored_flows newer ON newer.model_id = s.model_id
LEFT JOIN scored_flows older
       ON older.model_id = s.previous_model_id AND older.flow_id = newer.flow_id
GROUP BY ALL
