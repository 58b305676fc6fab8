-- Maximal runs of missing hours in each location's hourly series (DuckDB SQL).
WITH n AS (
    SELECT location_id, date, lead(date) OVER (PARTITION BY location_id ORDER BY date) AS nxt FROM hourly_weather
)
SELECT location_id, date + INTERVAL 1 HOUR AS gap_start, nxt - INTERVAL 1 HOUR AS gap_end,
       CAST((epoch(nxt) - epoch(date)) / 3600 - 1 AS BIGINT) AS missing_hours
FROM n WHERE epoch(nxt) - epoch(date) > 3600
