SELECT file_name, count(*) AS n_lines,
       count(*) FILTER (status = 'skipped') AS n_skipped,
       count(*) FILTER (status = 'ok') AS n_loaded,
       n_lines - n_skipped - n_loaded AS n_rejected,
       coalesce(sum(packets), 0) AS total_packets
FROM split_lines LEFT JOIN read_lines USING (line_id)
GROUP BY file_name
