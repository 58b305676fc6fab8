-- Per location and local day: readings, temperature range, largest rain (DuckDB SQL).
SELECT location_id, CAST(date AS DATE) AS day, CAST(count(*) AS BIGINT) AS readings,
       max(temp) AS temp_max, min(temp) AS temp_min, max(rain) AS rain_max
FROM current_weather_upsert GROUP BY ALL
