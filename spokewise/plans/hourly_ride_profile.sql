-- Rides by ISO weekday and hour of the start, split by rider type (DuckDB SQL).
SELECT CAST(isodow(started_at) AS INTEGER) AS weekday, CAST(hour(started_at) AS INTEGER) AS hour,
       CAST(count(*) AS BIGINT) AS rides, CAST(count_if(member_casual = 'member') AS BIGINT) AS member_rides,
       CAST(count_if(member_casual = 'casual') AS BIGINT) AS casual_rides
FROM clean_trips GROUP BY ALL
