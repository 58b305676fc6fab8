-- Share of rides per month that end where they started (DuckDB SQL).
SELECT start_year AS year, start_month AS month, CAST(count(*) AS BIGINT) AS rides,
       CAST(count_if(start_station_id = end_station_id) AS BIGINT) AS round_trips,
       count_if(start_station_id = end_station_id) / count(*) AS share
FROM clean_trips GROUP BY ALL
