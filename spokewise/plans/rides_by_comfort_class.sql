-- Rides per comfort class of the first site's reading in force at each start (DuckDB ASOF join).
WITH r AS (
    SELECT date, comfort_index FROM comfort_summary
    WHERE location_id = (SELECT min(site_id) FROM weather_sites)
), m AS (
    SELECT t.duration, r.comfort_index FROM clean_trips t ASOF JOIN r ON t.started_at >= r.date
)
SELECT comfort_index, CAST(count(*) AS BIGINT) AS rides, avg(duration) AS mean_duration FROM m GROUP BY comfort_index
