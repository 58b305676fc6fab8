-- Net flow per station and day with the net of the seven days ending on it (DuckDB SQL).
WITH obs AS (
    SELECT start_station_id AS station_id, started_at AS ts, true AS is_start FROM clean_trips
    UNION ALL
    SELECT end_station_id, ended_at, false FROM clean_trips
), d AS (
    SELECT station_id, CAST(ts AS DATE) AS day, CAST(count_if(is_start) AS BIGINT) AS departures,
           CAST(count_if(NOT is_start) AS BIGINT) AS arrivals,
           CAST(count_if(NOT is_start) - count_if(is_start) AS BIGINT) AS net
    FROM obs GROUP BY ALL
)
SELECT station_id, day, departures, arrivals, net,
       CAST(sum(net) OVER (PARTITION BY station_id ORDER BY day
                           RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS BIGINT) AS net_7d
FROM d
