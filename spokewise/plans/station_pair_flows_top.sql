-- The twenty most travelled origin-destination pairs (DuckDB SQL).
WITH p AS (
    SELECT start_station_id, end_station_id, CAST(count(*) AS BIGINT) AS rides, avg(duration) AS mean_duration
    FROM clean_trips GROUP BY ALL
)
SELECT CAST(row_number() OVER (ORDER BY rides DESC, start_station_id, end_station_id) AS INTEGER) AS rank,
       start_station_id, end_station_id, rides, mean_duration
FROM p QUALIFY rank <= 20
