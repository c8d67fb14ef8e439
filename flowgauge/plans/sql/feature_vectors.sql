SELECT flow_id, label, vector AS features, usable AS all_finite
FROM (
    SELECT flow_id, label, usable,
           [CASE WHEN f[1] IS NOT NULL THEN f[1]::FLOAT
                 WHEN f[2] IS NOT NULL OR regexp_full_match(f[3], '(?i) *[+-]?inf(inity)? *')
                 THEN (CASE WHEN trim(f[3])[1] = '-' THEN '-inf' ELSE 'inf' END)::FLOAT END
            FOR f IN list_zip(features, feature_numbers, feature_texts)] AS vector
    FROM read_flows
)
WHERE list_count(vector) = 76
