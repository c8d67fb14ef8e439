SELECT table_name, opened_after::INT AS opened_after, make_timestamp(epoch_us(written_at)) AS time,
       ip_address, max_packets AS max, min_packets AS min, avg_packets AS avg, std_packets AS std,
       address1, address2, address3, value1, value2, value3
FROM (
    SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY write_id) AS number,
           count(*) OVER (PARTITION BY table_name) AS n_writes
    FROM (
        SELECT 'ip_tracker' AS table_name, * FROM tracker_writes
        UNION ALL BY NAME
        SELECT 'popularity' AS table_name, * FROM popularity_writes
    )
)
JOIN range(1, 5) AS readers(opened_after) ON 4 * number <= opened_after * n_writes
QUALIFY write_id = max(write_id) OVER (PARTITION BY table_name, opened_after, written_at)
