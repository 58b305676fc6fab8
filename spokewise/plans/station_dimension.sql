-- One row per station: usual name, lower-median position, observations, first and last use (DuckDB SQL).
WITH obs AS (
    SELECT start_station_id AS station_id, start_station_name AS name, start_lat AS lat, start_lng AS lng, started_at AS ts, true AS is_start, start_year AS year, start_month AS month FROM clean_trips
    UNION ALL
    SELECT end_station_id, end_station_name, end_lat, end_lng, ended_at, false, start_year, start_month FROM clean_trips
), names AS (
    SELECT station_id, name, count(*) AS n FROM obs GROUP BY ALL
), top AS (
    SELECT station_id, name FROM (
        SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY n DESC, name) AS rn FROM names) WHERE rn = 1
), lat AS (
    SELECT station_id, lat FROM (
        SELECT station_id, lat, row_number() OVER (PARTITION BY station_id ORDER BY lat) AS rn,
               count(*) OVER (PARTITION BY station_id) AS c FROM obs) WHERE rn = (c + 1) // 2
), lng AS (
    SELECT station_id, lng FROM (
        SELECT station_id, lng, row_number() OVER (PARTITION BY station_id ORDER BY lng) AS rn,
               count(*) OVER (PARTITION BY station_id) AS c FROM obs) WHERE rn = (c + 1) // 2
), stats AS (
    SELECT station_id, CAST(count(*) AS BIGINT) AS observations, min(ts) AS first_seen, max(ts) AS last_seen
    FROM obs GROUP BY station_id
)
SELECT s.station_id, t.name, lat.lat AS latitude, lng.lng AS longitude, s.observations, s.first_seen, s.last_seen
FROM stats s JOIN top t USING (station_id) JOIN lat USING (station_id) JOIN lng USING (station_id)
