-- Trailing 24-hour mean temperature, rain total and hours per location (DuckDB SQL).
SELECT location_id, date,
       avg(temp) OVER w AS temp_mean_24h, sum(rain) OVER w AS rain_24h, CAST(count(*) OVER w AS BIGINT) AS hours_24h
FROM hourly_weather
WINDOW w AS (PARTITION BY location_id ORDER BY date RANGE BETWEEN INTERVAL 23 HOURS PRECEDING AND CURRENT ROW)
