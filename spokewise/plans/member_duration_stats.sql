-- Duration statistics per start month and rider type (DuckDB SQL).
SELECT start_year AS year, start_month AS month, member_casual, CAST(count(*) AS BIGINT) AS rides,
       avg(duration) AS mean_duration, min(duration) AS min_duration, max(duration) AS max_duration
FROM clean_trips GROUP BY ALL
