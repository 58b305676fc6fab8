-- Key checks of the three loaded tables (DuckDB SQL).
WITH t AS (
    SELECT ride_id, count(*) AS n, ride_id IS NULL AS nk FROM clean_trips GROUP BY ride_id
), h AS (
    SELECT location_id, date, count(*) AS n, location_id IS NULL OR date IS NULL AS nk FROM hourly_weather GROUP BY ALL
), c AS (
    SELECT location_id, date, count(*) AS n, location_id IS NULL OR date IS NULL AS nk FROM current_weather_upsert GROUP BY ALL
)
SELECT 'clean_trips' AS table_name, 'ride_id' AS key_columns, CAST(coalesce(sum(n), 0) AS BIGINT) AS "rows",
       CAST(count_if(n > 1) AS BIGINT) AS repeated_keys, CAST(coalesce(sum(CASE WHEN nk THEN n END), 0) AS BIGINT) AS null_keys FROM t
UNION ALL
SELECT 'hourly_weather', 'location_id,date', CAST(coalesce(sum(n), 0) AS BIGINT), CAST(count_if(n > 1) AS BIGINT),
       CAST(coalesce(sum(CASE WHEN nk THEN n END), 0) AS BIGINT) FROM h
UNION ALL
SELECT 'current_weather_upsert', 'location_id,date', CAST(coalesce(sum(n), 0) AS BIGINT), CAST(count_if(n > 1) AS BIGINT),
       CAST(coalesce(sum(CASE WHEN nk THEN n END), 0) AS BIGINT) FROM c
