-- Trip history, one run per export month: each ride's single version, in DuckDB SQL.
WITH c AS (
    SELECT *, count(*) OVER (PARTITION BY ride_id, source_month) AS n FROM flagged_rides WHERE complete
), m AS (
    SELECT ride_id, source_month, min(n) AS n FROM c GROUP BY ALL
), r AS (
    SELECT *, row_number() OVER (PARTITION BY ride_id ORDER BY source_month) AS rk,
           lead(source_month) OVER (PARTITION BY ride_id ORDER BY source_month) AS nxt
    FROM m
)
SELECT c.ride_id, c.rideable_type, c.s_ts AS started_at, c.e_ts AS ended_at,
       c.start_station_name, c.start_station_id, c.end_station_name, c.end_station_id,
       c.start_lat, c.start_lng, c.end_lat, c.end_lng, c.member_casual,
       CAST(year(c.s_ts) AS INTEGER) AS start_year, CAST(month(c.s_ts) AS INTEGER) AS start_month,
       CAST(day(c.s_ts) AS INTEGER) AS start_day,
       CAST(printf('%.2f', (epoch_us(c.e_ts) - epoch_us(c.s_ts)) / 60000000.0) AS DOUBLE) AS duration,
       CAST(strptime(c.source_month || '01', '%Y%m%d') + INTERVAL 1 MONTH AS TIMESTAMP) AS valid_from,
       CAST(strptime(r.nxt || '01', '%Y%m%d') + INTERVAL 1 MONTH AS TIMESTAMP) AS valid_to
FROM r JOIN c ON c.ride_id = r.ride_id AND c.source_month = r.source_month
WHERE r.rk = 1 AND r.n = 1
