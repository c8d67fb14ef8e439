SELECT column_name, label_value, count(*) AS n_flows,
       row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, label_value)::INT - 1
           AS label_index
FROM (
    SELECT unnest(['label1', 'label2', 'binary']) AS column_name,
           unnest([label1, label2, label::VARCHAR]) AS label_value
    FROM read_flows
)
WHERE label_value IS NOT NULL
GROUP BY column_name, label_value
