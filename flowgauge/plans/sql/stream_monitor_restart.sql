SELECT * EXCLUDE (ip_address) FROM live_popularity LEFT JOIN live_tracker USING (time)
