-- ride_ids occurring more than once among extracted rows, in DuckDB SQL.
WITH d AS (
    SELECT ride_id, count(*) AS n, count_if(complete) AS nc
    FROM flagged_rides
    GROUP BY ride_id, rideable_type, started_at, ended_at, start_station_name, start_station_id,
             end_station_name, end_station_id, start_lat, start_lng, end_lat, end_lng, member_casual, source_month
)
SELECT ride_id, CAST(sum(n) AS BIGINT) AS "rows", CAST(count(*) AS BIGINT) AS distinct_rows,
       CAST(sum(nc) AS BIGINT) AS complete_rows
FROM d GROUP BY ride_id HAVING sum(n) > 1
