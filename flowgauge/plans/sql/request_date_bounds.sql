SELECT request_id, start_epoch, end_epoch,
       CASE WHEN start_epoch IS NULL OR end_epoch IS NULL THEN 'bad_date'
            WHEN start_epoch > end_epoch THEN 'reversed'
            ELSE 'ok' END AS status
FROM dated_requests
