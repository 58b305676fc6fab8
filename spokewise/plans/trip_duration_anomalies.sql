-- Non-positive and over-limit durations per start month, in DuckDB SQL.
SELECT start_year AS year, start_month AS month, CAST(count(*) AS BIGINT) AS rides,
       CAST(count_if(duration <= 0) AS BIGINT) AS non_positive,
       CAST(count_if(duration > 1500) AS BIGINT) AS over_limit, max(duration) AS longest
FROM clean_trips GROUP BY ALL
