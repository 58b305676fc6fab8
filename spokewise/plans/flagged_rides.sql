-- Extracted trip rows with parsed times, their status and the row's completeness (DuckDB SQL).
WITH parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(started_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
                  AND TRY_CAST(substr(started_at, 18, 2) AS INTEGER) < 60
             THEN try_strptime(substr(started_at, 1, 19), '%Y-%m-%d %H:%M:%S')
                  + to_microseconds(TRY_CAST(rpad(substr(started_at, 21), 6, '0') AS BIGINT)) END AS s_ts,
        CASE WHEN regexp_full_match(ended_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
                  AND TRY_CAST(substr(ended_at, 18, 2) AS INTEGER) < 60
             THEN try_strptime(substr(ended_at, 1, 19), '%Y-%m-%d %H:%M:%S')
                  + to_microseconds(TRY_CAST(rpad(substr(ended_at, 21), 6, '0') AS BIGINT)) END AS e_ts,
        (ride_id IS NULL OR ride_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A'))
        OR (rideable_type IS NULL OR rideable_type IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A'))
        OR (started_at IS NULL OR started_at IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A'))
        OR (ended_at IS NULL OR ended_at IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A'))
        OR (start_station_name IS NULL OR start_station_name IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A'))
        OR (start_station_id IS NULL OR start_station_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A'))
        OR (end_station_name IS NULL OR end_station_name IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A'))
        OR (end_station_id IS NULL OR end_station_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A'))
        OR (member_casual IS NULL OR member_casual IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A'))
        OR (start_lat IS NULL OR CAST(start_lat AS VARCHAR) IN ('nan', '-nan'))
        OR (start_lng IS NULL OR CAST(start_lng AS VARCHAR) IN ('nan', '-nan'))
        OR (end_lat IS NULL OR CAST(end_lat AS VARCHAR) IN ('nan', '-nan'))
        OR (end_lng IS NULL OR CAST(end_lng AS VARCHAR) IN ('nan', '-nan')) AS has_missing
    FROM rides
)
SELECT *,
    CASE WHEN started_at IS NULL OR started_at IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN 'missing'
         WHEN s_ts IS NOT NULL THEN 'ok' ELSE 'malformed' END AS s_status,
    CASE WHEN ended_at IS NULL OR ended_at IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN 'missing'
         WHEN e_ts IS NOT NULL THEN 'ok' ELSE 'malformed' END AS e_status,
    NOT has_missing AND s_ts IS NOT NULL AND e_ts IS NOT NULL AS complete
FROM parsed
