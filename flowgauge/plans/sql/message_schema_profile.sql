SELECT key AS field_name, key IN (FROM header_list) AS expected, count(*) AS n_present,
       (SELECT count(*) FROM flow_messages JOIN objects USING (message_id)) - count(*) AS n_absent,
       count(*) FILTER (json_type = 'NULL') AS n_null,
       count(*) FILTER (json_type IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS n_number,
       count(*) FILTER (json_type = 'VARCHAR') AS n_string,
       count(*) FILTER (json_type IN ('BOOLEAN', 'ARRAY', 'OBJECT')) AS n_other
FROM flow_messages JOIN members USING (message_id)
GROUP BY key
