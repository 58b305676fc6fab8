-- Station IDs observed with more than one distinct name (DuckDB SQL).
WITH obs AS (
    SELECT start_station_id AS station_id, start_station_name AS name, start_lat AS lat, start_lng AS lng, started_at AS ts, true AS is_start, start_year AS year, start_month AS month FROM clean_trips
    UNION ALL
    SELECT end_station_id, end_station_name, end_lat, end_lng, ended_at, false, start_year, start_month FROM clean_trips
), names AS (
    SELECT station_id, name, count(*) AS n FROM obs GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY n DESC, name) AS rn FROM names
)
SELECT station_id, CAST(count(*) AS BIGINT) AS names, CAST(sum(n) AS BIGINT) AS observations,
       max(CASE WHEN rn = 1 THEN name END) AS top_name
FROM ranked GROUP BY station_id HAVING count(*) > 1
