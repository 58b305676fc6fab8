-- The clean trip table in DuckDB SQL: complete rows whose ride_id occurs once among them.
WITH complete AS (
    SELECT * FROM flagged_rides WHERE complete
), singles AS (
    SELECT ride_id FROM complete GROUP BY ride_id HAVING count(*) = 1
)
SELECT c.ride_id, c.rideable_type, c.s_ts AS started_at, c.e_ts AS ended_at,
       c.start_station_name, c.start_station_id, c.end_station_name, c.end_station_id,
       c.start_lat, c.start_lng, c.end_lat, c.end_lng, c.member_casual,
       CAST(year(c.s_ts) AS INTEGER) AS start_year,
       CAST(month(c.s_ts) AS INTEGER) AS start_month,
       CAST(day(c.s_ts) AS INTEGER) AS start_day,
       CAST(printf('%.2f', (epoch_us(c.e_ts) - epoch_us(c.s_ts)) / 60000000.0) AS DOUBLE) AS duration
FROM complete c JOIN singles s ON c.ride_id = s.ride_id
