WITH judged AS (
    SELECT position, value,
           CASE WHEN coalesce(trim(text, ' '), '') = '' THEN 'missing'
                WHEN regexp_full_match(text, '(?i) *nan *') THEN 'nan'
                WHEN value IS NOT NULL THEN 'finite'
                WHEN number IS NOT NULL OR regexp_full_match(text, '(?i) *[+-]?inf(inity)? *')
                THEN 'infinite'
                ELSE 'unreadable' END AS kind
    FROM (
        SELECT unnest(range(1, 77)) AS position, unnest(feature_texts) AS text,
               unnest(feature_numbers) AS number, unnest(features) AS value
        FROM read_flows
    )
)
SELECT feature, position::INT AS position,
       count(*) FILTER (kind = 'missing') AS n_missing,
       count(*) FILTER (kind = 'nan') AS n_nan,
       count(*) FILTER (kind = 'infinite') AS n_infinite,
       count(*) FILTER (kind = 'finite') AS n_finite,
       count(*) FILTER (kind = 'unreadable') AS n_unreadable,
       min(value)::FLOAT AS min_value, max(value)::FLOAT AS max_value
FROM feature_list LEFT JOIN judged USING (position)
GROUP BY ALL
