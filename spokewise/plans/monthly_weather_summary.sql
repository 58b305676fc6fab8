-- Hours, temperature range and mean, rain total and rainy hours per location and month (DuckDB SQL).
SELECT location_id, year, month, CAST(count(*) AS BIGINT) AS hours, min(temp) AS temp_min, max(temp) AS temp_max,
       avg(temp) AS temp_mean, sum(rain) AS rain_total, CAST(count_if(rain > 0) AS BIGINT) AS rainy_hours
FROM hourly_weather GROUP BY ALL
