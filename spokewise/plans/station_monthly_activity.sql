-- Rides starting and ending at each station per start month (DuckDB SQL).
WITH obs AS (
    SELECT start_station_id AS station_id, start_station_name AS name, start_lat AS lat, start_lng AS lng, started_at AS ts, true AS is_start, start_year AS year, start_month AS month FROM clean_trips
    UNION ALL
    SELECT end_station_id, end_station_name, end_lat, end_lng, ended_at, false, start_year, start_month FROM clean_trips
)
SELECT station_id, year, month, CAST(count_if(is_start) AS BIGINT) AS starts,
       CAST(count_if(NOT is_start) AS BIGINT) AS ends
FROM obs GROUP BY ALL
