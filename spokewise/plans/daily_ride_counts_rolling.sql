-- Rides per day with the total of the seven days ending on it (DuckDB SQL).
WITH d AS (
    SELECT CAST(started_at AS DATE) AS ride_date, CAST(count(*) AS BIGINT) AS rides FROM clean_trips GROUP BY ALL
)
SELECT a.ride_date, a.rides,
       CAST((SELECT sum(b.rides) FROM d b WHERE b.ride_date BETWEEN a.ride_date - 6 AND a.ride_date) AS BIGINT) AS rides_7d
FROM d a
