SELECT flow_id, model_id, label, probability, prediction
FROM scored_flows
WHERE is_current
