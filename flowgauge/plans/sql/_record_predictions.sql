-- The result of csv_replay_to_classifier but for the message ids, which are only unique.
SELECT file_name,
       row_number() OVER (PARTITION BY file_name ORDER BY line_no, line_id) AS sequence_no,
       label, probability, prediction
FROM read_lines
JOIN capture_lines USING (line_id)
LEFT JOIN (FROM scores WHERE origin = 'line' AND is_current) USING (origin, id)
