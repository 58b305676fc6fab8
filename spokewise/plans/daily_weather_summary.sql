-- One row per location and UTC day of the hourly weather (DuckDB SQL).
SELECT location_id, CAST(date AS DATE) AS day, CAST(count(*) AS BIGINT) AS hours, max(temp) AS temp_max,
       min(temp) AS temp_min, avg(temp) AS temp_mean, sum(rain) AS rain_total, avg(humidity) AS humidity_mean
FROM hourly_weather GROUP BY ALL
