-- Hourly-weather history from its definition: an image per fetch day, every key at every run (DuckDB SQL).
WITH runs AS (
    SELECT DISTINCT CAST(fetched_at AS DATE) AS run_day FROM hourly_payloads
), img_rows AS (
    SELECT p.*, runs.run_day FROM hourly_payload_rows p JOIN runs ON CAST(p.fetched_at AS DATE) <= runs.run_day
), newest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY location_id, date, run_day
                                     ORDER BY fetched_at DESC, payload_id DESC) AS rn
        FROM img_rows)
    WHERE rn = 1
), image AS (
    SELECT location_id, date, run_day, temp, temp_feel, humidity, rain,
           max(temp) OVER (PARTITION BY location_id, CAST(date AS DATE), run_day) AS day_temp_max,
           min(temp) OVER (PARTITION BY location_id, CAST(date AS DATE), run_day) AS day_temp_min
    FROM newest
    WHERE temp IS NOT NULL AND temp_feel IS NOT NULL AND humidity IS NOT NULL AND rain IS NOT NULL
), keys AS (
    SELECT DISTINCT location_id, date FROM image
), states AS (
    SELECT k.location_id, k.date, r.run_day, i.temp, i.temp_feel, i.humidity, i.rain,
           i.day_temp_max, i.day_temp_min, i.location_id IS NOT NULL AS present
    FROM keys k CROSS JOIN runs r
    LEFT JOIN image i ON i.location_id = k.location_id AND i.date = k.date AND i.run_day = r.run_day
), flagged AS (
    SELECT *,
           lag(present) OVER w AS p_present, lag(temp) OVER w AS p_temp, lag(temp_feel) OVER w AS p_feel,
           lag(humidity) OVER w AS p_hum, lag(rain) OVER w AS p_rain
    FROM states
    WINDOW w AS (PARTITION BY location_id, date ORDER BY run_day)
), changes AS (
    SELECT * FROM flagged
    WHERE (p_present IS NULL AND present)
       OR (p_present IS NOT NULL AND present <> p_present)
       OR (present AND p_present AND (temp IS DISTINCT FROM p_temp OR temp_feel IS DISTINCT FROM p_feel
                                      OR humidity IS DISTINCT FROM p_hum OR rain IS DISTINCT FROM p_rain))
), versions AS (
    SELECT *, CAST(run_day + INTERVAL 1 DAY AS TIMESTAMP) AS valid_from,
           lead(CAST(run_day + INTERVAL 1 DAY AS TIMESTAMP)) OVER (PARTITION BY location_id, date ORDER BY run_day) AS valid_to
    FROM changes
)
SELECT location_id, date, temp, temp_feel, humidity, rain,
       CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST(day(date) AS INTEGER) AS day, CAST(hour(date) AS INTEGER) AS hour,
       day_temp_max, day_temp_min, valid_from, valid_to
FROM versions WHERE present
