-- Current-weather history, one run per valid reply in arrival order (DuckDB SQL).
WITH v AS (
    SELECT *,
           lag(received_at) OVER w AS prev_arrival,
           lag(date) OVER w AS p_date, lag(temp) OVER w AS p_temp, lag(temp_feel) OVER w AS p_feel,
           lag(humidity) OVER w AS p_hum, lag(rain) OVER w AS p_rain
    FROM parse_current_replies WHERE valid
    WINDOW w AS (PARTITION BY location_id ORDER BY received_at, poll_id)
), ch AS (
    SELECT * FROM v
    WHERE prev_arrival IS NULL OR date IS DISTINCT FROM p_date OR temp IS DISTINCT FROM p_temp
       OR temp_feel IS DISTINCT FROM p_feel OR humidity IS DISTINCT FROM p_hum OR rain IS DISTINCT FROM p_rain
)
SELECT location_id, date, temp, temp_feel, humidity, rain, year, month, day, hour,
       received_at AS valid_from,
       lead(received_at) OVER (PARTITION BY location_id ORDER BY received_at, poll_id) AS valid_to
FROM ch
