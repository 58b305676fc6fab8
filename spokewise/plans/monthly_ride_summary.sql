-- Monthly ridership over the clean trip table (the `clean_trips` view), in DuckDB SQL.
-- The mean is taken from whole hundredths in integer arithmetic, rounded half away from zero.
WITH t AS (
    SELECT start_year, start_month, member_casual, rideable_type,
           CAST(round(duration * 100) AS BIGINT) AS h
    FROM clean_trips
), m AS (
    SELECT start_year AS year, start_month AS month,
           CAST(count(*) AS BIGINT) AS total_rides,
           CAST(count_if(member_casual = 'member') AS BIGINT) AS member_rides,
           CAST(count_if(member_casual = 'casual') AS BIGINT) AS casual_rides,
           CAST(count_if(rideable_type = 'electric_bike') AS BIGINT) AS electric_bike_rides,
           CAST(count_if(rideable_type = 'docked_bike') AS BIGINT) AS docked_bike_rides,
           CAST(count_if(rideable_type = 'classic_bike') AS BIGINT) AS classic_bike_rides,
           CAST(sum(h) AS BIGINT) AS s
    FROM t GROUP BY start_year, start_month
)
SELECT year, month, total_rides, member_rides, casual_rides, electric_bike_rides,
       docked_bike_rides, classic_bike_rides,
       sign(s) * ((2 * abs(s) + total_rides) // (2 * total_rides)) / 100.0 AS average_duration
FROM m ORDER BY year, month
