-- Hourly keys classified between the replies fetched before the last fetch day and all replies (DuckDB SQL).
WITH cut AS (
    SELECT date_trunc('day', max(fetched_at)) AS t FROM hourly_payloads
), o AS (
    SELECT location_id, date, temp, temp_feel, humidity, rain FROM (
        SELECT *, row_number() OVER (PARTITION BY location_id, date ORDER BY fetched_at DESC, payload_id DESC) AS rn
        FROM hourly_payload_rows WHERE fetched_at < (SELECT t FROM cut))
    WHERE rn = 1 AND temp IS NOT NULL AND temp_feel IS NOT NULL AND humidity IS NOT NULL AND rain IS NOT NULL
), n AS (
    SELECT location_id, date, temp, temp_feel, humidity, rain FROM hourly_weather
)
SELECT coalesce(o.location_id, n.location_id) AS location_id, coalesce(o.date, n.date) AS date,
       CASE WHEN o.location_id IS NULL THEN 'insert'
            WHEN n.location_id IS NULL THEN 'delete'
            WHEN o.temp IS DISTINCT FROM n.temp OR o.temp_feel IS DISTINCT FROM n.temp_feel
              OR o.humidity IS DISTINCT FROM n.humidity OR o.rain IS DISTINCT FROM n.rain THEN 'update'
            ELSE 'unchanged' END AS change,
       o.temp AS old_temp, n.temp AS new_temp
FROM o FULL OUTER JOIN n ON o.location_id = n.location_id AND o.date = n.date
