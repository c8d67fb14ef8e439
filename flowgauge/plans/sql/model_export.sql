SELECT model_id, intercept, weights,
       count(margin) AS n_scored, count(*) FILTER (prediction = 1) AS n_flagged,
       min(probability) AS min_probability, avg(probability) AS avg_probability,
       max(probability) AS max_probability
FROM saved_models LEFT JOIN scored_flows USING (model_id)
GROUP BY ALL
