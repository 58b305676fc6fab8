-- Every current-conditions reply parsed into the reading layout (DuckDB SQL).
WITH j AS (
    SELECT poll_id, location_id, received_at,
           CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS b
    FROM current_polls
), f AS (
    SELECT poll_id, location_id, received_at, b,
           CASE WHEN json_type(b, '$.current.last_updated') = 'VARCHAR' THEN json_extract_string(b, '$.current.last_updated') END AS lu
    FROM j
), d AS (
    SELECT *, CASE WHEN regexp_full_match(lu, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}')
                   THEN try_strptime(lu, '%Y-%m-%d %H:%M') END AS date
    FROM f
)
SELECT poll_id, location_id, received_at, date IS NOT NULL AS valid, date,
       CASE WHEN date IS NOT NULL THEN TRY_CAST(json_extract_string(b, '$.current.temp_f') AS DOUBLE) END AS temp,
       CASE WHEN date IS NOT NULL THEN TRY_CAST(json_extract_string(b, '$.current.feelslike_f') AS DOUBLE) END AS temp_feel,
       CASE WHEN date IS NOT NULL THEN TRY_CAST(json_extract_string(b, '$.current.humidity') AS DOUBLE) END AS humidity,
       CASE WHEN date IS NOT NULL THEN TRY_CAST(json_extract_string(b, '$.current.precip_mm') AS DOUBLE) END AS rain,
       CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST(day(date) AS INTEGER) AS day, CAST(hour(date) AS INTEGER) AS hour
FROM d
