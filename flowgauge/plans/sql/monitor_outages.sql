WITH neighbours AS (
    SELECT lag(time) OVER in_order AS last_before, time AS first_after,
           row_number() OVER in_order AS place
    FROM stored_popularity
    WINDOW in_order AS (ORDER BY time)
)
SELECT last_before, first_after,
       (epoch_us(first_after) - epoch_us(last_before)) / 1e6 AS gap_seconds,
       place - lag(place, 1, 1) OVER (ORDER BY place) AS n_rows_before
FROM neighbours
WHERE first_after > last_before + INTERVAL 10 SECONDS
