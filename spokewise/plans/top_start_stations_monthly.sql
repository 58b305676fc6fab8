-- The ten busiest start stations of each month (DuckDB SQL).
WITH c AS (
    SELECT start_year AS year, start_month AS month, start_station_id AS station_id, CAST(count(*) AS BIGINT) AS starts
    FROM clean_trips GROUP BY ALL
), r AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY year, month ORDER BY starts DESC, station_id) AS INTEGER) AS rank FROM c
)
SELECT year, month, rank, station_id, starts FROM r WHERE rank <= 10
