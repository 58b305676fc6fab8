-- Each station's longest time without a use, and its mean gap (DuckDB SQL).
WITH uses AS (
    SELECT start_station_id AS station_id, started_at AS instant FROM clean_trips
    UNION
    SELECT end_station_id, ended_at FROM clean_trips
), gaps AS (
    SELECT station_id, instant AS idle_from, lead(instant) OVER (PARTITION BY station_id ORDER BY instant) AS idle_until FROM uses
), timed AS (
    SELECT *, date_diff('microsecond', idle_from, idle_until) / 3600000000.0 AS hours FROM gaps WHERE idle_until IS NOT NULL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY hours DESC, idle_from) AS place,
           avg(hours) OVER (PARTITION BY station_id) AS mean_gap_hours
    FROM timed
)
SELECT station_id, idle_from, idle_until, CAST(hours AS DOUBLE) AS idle_hours, mean_gap_hours FROM ranked WHERE place = 1
