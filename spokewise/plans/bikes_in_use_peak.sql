-- Each day's most rides under way at one instant, and when (DuckDB SQL).
WITH trips AS (
    SELECT started_at, ended_at FROM clean_trips WHERE ended_at > started_at
), events AS (
    SELECT started_at AS instant, 1 AS change FROM trips
    UNION ALL
    SELECT ended_at, -1 FROM trips
    UNION ALL
    SELECT unnest(generate_series(date_trunc('day', started_at), ended_at - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)), 0 FROM trips
), levels AS (
    SELECT instant, sum(sum(change)) OVER (ORDER BY instant) AS level FROM events GROUP BY instant
), ranked AS (
    SELECT CAST(instant AS DATE) AS day, level, instant,
           row_number() OVER (PARTITION BY CAST(instant AS DATE) ORDER BY level DESC, instant) AS place
    FROM levels WHERE level > 0
)
SELECT day, CAST(level AS BIGINT) AS peak, instant AS peak_at FROM ranked WHERE place = 1
