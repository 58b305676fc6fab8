-- Archive replies whose axis is empty or whose arrays disagree with it (DuckDB SQL).
WITH p AS (
    SELECT payload_id, location_id,
           hourly.step_seconds > 0 AND hourly."time" < hourly.time_end AS axis_ok,
           (hourly.time_end - hourly."time" + hourly.step_seconds - 1) // hourly.step_seconds AS n,
           coalesce(len(hourly.temperature_2m), 0) AS a, coalesce(len(hourly.relative_humidity_2m), 0) AS b,
           coalesce(len(hourly.apparent_temperature), 0) AS c, coalesce(len(hourly.rain), 0) AS d
    FROM hourly_payloads
)
SELECT payload_id, location_id,
       CASE WHEN NOT coalesce(axis_ok, false) THEN 'bad_axis' ELSE 'length_mismatch' END AS reason,
       CAST(CASE WHEN coalesce(axis_ok, false) THEN n END AS BIGINT) AS expected,
       CAST(least(a, b, c, d) AS BIGINT) AS shortest, CAST(greatest(a, b, c, d) AS BIGINT) AS longest
FROM p
WHERE NOT coalesce(axis_ok, false) OR a <> n OR b <> n OR c <> n OR d <> n
