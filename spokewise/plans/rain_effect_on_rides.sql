-- Mean rides in dry and rainy hours of the first site, per hour of the day (DuckDB SQL).
WITH counts AS (
    SELECT date_trunc('hour', started_at) AS ride_hour, count(*) AS rides FROM clean_trips GROUP BY 1
), hours AS (
    SELECT w.date, w.rain > 0 AS rainy, coalesce(c.rides, 0) AS rides
    FROM hourly_weather w LEFT JOIN counts c ON c.ride_hour = w.date
    WHERE w.location_id = (SELECT min(location_id) FROM hourly_weather)
      AND w.date BETWEEN (SELECT min(ride_hour) FROM counts) AND (SELECT max(ride_hour) FROM counts)
), means AS (
    SELECT CAST(hour(date) AS INTEGER) AS hour, count(*) FILTER (NOT rainy) AS dry_hours, count(*) FILTER (rainy) AS rainy_hours,
           avg(rides) FILTER (NOT rainy) AS dry_mean, avg(rides) FILTER (rainy) AS rainy_mean
    FROM hours GROUP BY 1
)
SELECT *, rainy_mean / nullif(dry_mean, 0) - 1 AS change FROM means
