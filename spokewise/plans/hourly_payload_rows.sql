-- One row per element of every valid hourly archive reply (DuckDB SQL).
WITH p AS (
    SELECT payload_id, location_id, fetched_at, hourly,
           CASE WHEN hourly.step_seconds > 0 AND hourly."time" < hourly.time_end
                THEN (hourly.time_end - hourly."time" + hourly.step_seconds - 1) // hourly.step_seconds END AS n
    FROM hourly_payloads
), v AS (
    SELECT * FROM p
    WHERE n IS NOT NULL
      AND coalesce(len(hourly.temperature_2m), 0) = n AND coalesce(len(hourly.relative_humidity_2m), 0) = n
      AND coalesce(len(hourly.apparent_temperature), 0) = n AND coalesce(len(hourly.rain), 0) = n
), e AS (
    SELECT payload_id, location_id, fetched_at, hourly, unnest(range(n)) AS i FROM v
)
SELECT payload_id, location_id, fetched_at,
       make_timestamp((hourly."time" + i * hourly.step_seconds) * 1000000) AS date,
       CASE WHEN CAST(hourly.temperature_2m[i + 1] AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE hourly.temperature_2m[i + 1] END AS temp,
       CASE WHEN CAST(hourly.apparent_temperature[i + 1] AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE hourly.apparent_temperature[i + 1] END AS temp_feel,
       CASE WHEN CAST(hourly.relative_humidity_2m[i + 1] AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE hourly.relative_humidity_2m[i + 1] END AS humidity,
       CASE WHEN CAST(hourly.rain[i + 1] AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE hourly.rain[i + 1] END AS rain
FROM e
