-- Hourly weather rows at each stage from replies to the table (DuckDB SQL).
SELECT 'payloads' AS stage, CAST(count(*) AS BIGINT) AS "rows" FROM hourly_payloads
UNION ALL
SELECT 'invalid', CAST(count(*) AS BIGINT) FROM hourly_payloads
WHERE NOT coalesce(hourly.step_seconds > 0 AND hourly."time" < hourly.time_end, false)
   OR coalesce(len(hourly.temperature_2m), 0) <> (hourly.time_end - hourly."time" + hourly.step_seconds - 1) // hourly.step_seconds
   OR coalesce(len(hourly.relative_humidity_2m), 0) <> (hourly.time_end - hourly."time" + hourly.step_seconds - 1) // hourly.step_seconds
   OR coalesce(len(hourly.apparent_temperature), 0) <> (hourly.time_end - hourly."time" + hourly.step_seconds - 1) // hourly.step_seconds
   OR coalesce(len(hourly.rain), 0) <> (hourly.time_end - hourly."time" + hourly.step_seconds - 1) // hourly.step_seconds
UNION ALL
SELECT 'expanded', CAST(count(*) AS BIGINT) FROM hourly_payload_rows
UNION ALL
SELECT 'newest', CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT location_id, date FROM hourly_payload_rows)
UNION ALL
SELECT 'complete', CAST(count(*) AS BIGINT) FROM hourly_weather
