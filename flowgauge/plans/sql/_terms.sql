WITH
feature_list AS (
    SELECT unnest($feature_names) AS feature, unnest(range(1, 77))::INT AS position
),
header_list AS (SELECT unnest($headers) AS header),

-- Report requests with the midnights of their valid dates.
dated_requests AS (
    SELECT *, midnights[1] AS start_epoch, midnights[2] AS end_epoch
    FROM (
        SELECT *,
               [CASE WHEN regexp_full_match(d, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                      AND d NOT LIKE '%/0000'
                     THEN epoch(try_strptime(d, '%d/%m/%Y'))::BIGINT END
                FOR d IN [start_date, end_date]] AS midnights
        FROM report_requests
    )
),

-- Payloads that are one object in strict JSON, and the last value of each of their keys.
objects AS (
    SELECT DISTINCT message_id, CASE WHEN json_valid(payload) THEN payload END AS payload
    FROM flow_messages
    WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END
      AND NOT regexp_matches(
          regexp_replace(payload, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]')
),
members AS (
    SELECT message_id, key, json_type(value) AS json_type, value ->> '$' AS text
    FROM (
        SELECT message_id,
               unnest(json_keys(payload)) AS key,
               unnest(json_extract(payload, '$.*')) AS value,
               generate_subscripts(json_keys(payload), 1) AS place
        FROM objects
    )
    QUALIFY place = max(place) OVER (PARTITION BY message_id, key)
),
object_texts AS (
    SELECT message_id,
           map_from_entries(list((key, text)) FILTER (key IS NOT NULL)) AS texts
    FROM objects LEFT JOIN members USING (message_id)
    GROUP BY message_id
),

-- CSV lines with their fields, which are null if the line misuses quotes.
split_lines AS (
    SELECT *,
           CASE WHEN line_no = 1 OR trim(line_text, ' ') = '' THEN 'skipped'
                WHEN fields IS NULL THEN 'broken'
                WHEN len(fields) < 81 THEN 'short'
                WHEN len(fields) > 81 THEN 'long'
                ELSE 'ok' END AS status
    FROM (
        SELECT *,
               CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)*') THEN [
                   nullif(CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
                   FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
               ] END AS fields
        FROM capture_lines
    )
),

-- Flows from all three origins, with their texts read as numbers by the same rules.
texts AS NOT MATERIALIZED (
    SELECT 'flow' AS origin, flow_id AS id, src_ip, dst_ip, label1, label2,
           [flow_time] || $feature_columns AS numeric_texts
    FROM flows
    UNION ALL
    SELECT 'message', message_id,
           texts['Src IP'], texts['Dst IP'], texts['Label1'], texts['Label2'],
           [texts[key] FOR key IN ['Timestamp'] || $feature_headers]
    FROM object_texts
    UNION ALL
    SELECT 'line', line_id, fields[1], fields[2], fields[80], fields[81], fields[3:79]
    FROM split_lines
    WHERE status = 'ok'
),
records AS NOT MATERIALIZED (
    SELECT origin, id, src_ip, dst_ip, label1, label2,
           numeric_texts[2:] AS feature_texts,
           CASE WHEN label1 IN ('VPN', 'Tor') THEN 1 ELSE 0 END AS label,
           CASE WHEN isfinite(numbers[1]) THEN numbers[1] END AS epoch,
           CASE WHEN epoch >= 0 AND epoch < 4102444800 THEN epoch END AS valid_epoch,
           DATE '1970-01-01' + (floor(valid_epoch)::BIGINT // 86400)::INT AS day,
           CASE WHEN isfinite(numbers[3]) THEN numbers[3] END AS packets,
           numbers[2:] AS feature_numbers,
           [CASE WHEN isfinite(TRY_CAST(x AS FLOAT)) THEN TRY_CAST(x AS FLOAT)::DOUBLE END
            FOR x IN numbers[2:]] AS features,
           list_count(features) = 76 AS usable
    FROM (
        SELECT *,
               [CASE WHEN regexp_full_match(t, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                     THEN TRY_CAST(t AS DOUBLE) END
                FOR t IN numeric_texts] AS numbers
        FROM texts
    )
),
read_flows AS (SELECT id AS flow_id, * FROM records WHERE origin = 'flow'),
read_lines AS (SELECT id AS line_id, * FROM records WHERE origin = 'line'),

-- One row per delivery of a JSON object, and one per distinct message.
deliveries AS (
    SELECT message_id,
           epoch_us(received_at) AS micros,
           make_timestamp(micros) AS received_at,
           make_timestamp(micros // 2000000 * 2000000) AS time,
           records.*
    FROM flow_messages JOIN records ON origin = 'message' AND id = message_id
),
messages AS (SELECT DISTINCT * FROM deliveries),

-- The margin of every usable flow and message under every saved model.
scores AS NOT MATERIALIZED (
    SELECT origin, id, model_id, epoch_us(saved_at) AS saved_micros,
           model_id = (SELECT max(model_id) FROM saved_models) AS is_current,
           intercept + list_sum([w[1] * w[2] FOR w IN list_zip(weights, features)]) AS margin,
           1 / (1 + exp(least(-margin, 709))) AS probability,
           (margin > 0)::INT AS prediction
    FROM records, saved_models
    WHERE usable
),
scored_flows AS (
    SELECT * FROM read_flows JOIN (FROM scores WHERE origin = 'flow') USING (origin, id)
),
message_scores AS (
    SELECT id AS message_id, * EXCLUDE (origin, id) FROM scores WHERE origin = 'message'
),

-- The monitor's two tables for the live stream, and the stored tracker table. Casting by way of
-- text lets a figure that overflows 32 bits become infinite.
live_tracker AS (
    SELECT time, src_ip AS ip_address,
           max(packets)::VARCHAR::FLOAT AS max, min(packets)::VARCHAR::FLOAT AS min,
           avg(packets)::VARCHAR::FLOAT AS avg, stddev_pop(packets)::VARCHAR::FLOAT AS std
    FROM deliveries
    WHERE src_ip = '10.152.152.11' AND packets IS NOT NULL
    GROUP BY ALL
),
live_popularity AS (
    SELECT time,
           addresses[1] AS address1, addresses[2] AS address2, addresses[3] AS address3,
           counts[1] AS value1, counts[2] AS value2, counts[3] AS value3
    FROM (
        SELECT time,
               list_concat(list(src_ip ORDER BY n DESC, src_ip NULLS FIRST) FILTER (n > 0),
                           ['', '', '']) AS addresses,
               list_concat(list(n ORDER BY n DESC) FILTER (n > 0), [0, 0, 0]) AS counts
        FROM (
            SELECT unnest(generate_series(min(time), max(time), INTERVAL 2 SECONDS)) AS time
            FROM deliveries
        )
        LEFT JOIN (
            SELECT time, src_ip, count(*)::INT AS n FROM deliveries GROUP BY ALL
        ) USING (time)
        GROUP BY time
    )
),
stored_tracker AS (
    SELECT make_timestamp(epoch_us(written_at)) AS time, ip_address,
           max_packets AS max, min_packets AS min, avg_packets AS avg, std_packets AS std
    FROM tracker_writes
    QUALIFY write_id = max(write_id) OVER (PARTITION BY written_at)
),
stored_popularity AS (
    SELECT make_timestamp(epoch_us(written_at)) AS time, * EXCLUDE (written_at)
    FROM popularity_writes
    QUALIFY write_id = max(write_id) OVER (PARTITION BY written_at)
)
