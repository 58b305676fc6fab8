-- The hourly weather table: newest reply per (location_id, date), complete rows, day range (DuckDB SQL).
WITH r AS (
    SELECT *, row_number() OVER (PARTITION BY location_id, date ORDER BY fetched_at DESC, payload_id DESC) AS rn
    FROM hourly_payload_rows
), n AS (
    SELECT * FROM r
    WHERE rn = 1 AND temp IS NOT NULL AND temp_feel IS NOT NULL AND humidity IS NOT NULL AND rain IS NOT NULL
)
SELECT location_id, date, temp, temp_feel, humidity, rain,
       CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST(day(date) AS INTEGER) AS day, CAST(hour(date) AS INTEGER) AS hour,
       max(temp) OVER (PARTITION BY location_id, CAST(date AS DATE)) AS day_temp_max,
       min(temp) OVER (PARTITION BY location_id, CAST(date AS DATE)) AS day_temp_min
FROM n
