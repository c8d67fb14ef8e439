SELECT *, 'recomputed' AS origin FROM live_tracker
UNION ALL
SELECT *, 'stored'
FROM stored_tracker
WHERE time_bucket(INTERVAL 2 SECONDS, time) NOT IN (SELECT time FROM live_tracker)
