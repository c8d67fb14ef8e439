SELECT flow_id,
       (row_number() OVER (PARTITION BY flow_id ORDER BY contribution DESC, place))::INT AS position,
       feature, value::FLOAT AS feature_value, feature_mean, contribution
FROM (
    SELECT flow_id, prediction, feature, position AS place, features[position] AS value,
           avg(features[position]) OVER (PARTITION BY position) AS feature_mean,
           weights[position] * (value - feature_mean) AS contribution
    FROM scored_flows JOIN saved_models USING (model_id), feature_list
    WHERE is_current AND weights[position] != 0
)
WHERE prediction = 1
QUALIFY position <= 3
