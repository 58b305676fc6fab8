-- Rides per start hour with the first site's archive weather of that hour (DuckDB SQL).
WITH h AS (
    SELECT date_trunc('hour', started_at) AS ride_hour, CAST(count(*) AS BIGINT) AS rides FROM clean_trips GROUP BY 1
), w AS (
    SELECT date AS ride_hour, temp, humidity, rain FROM hourly_weather
    WHERE location_id = (SELECT min(site_id) FROM weather_sites)
)
SELECT h.ride_hour, h.rides, w.temp, w.humidity, w.rain FROM h LEFT JOIN w USING (ride_hour)
