-- The four not-null checks of the two marts (DuckDB SQL).
SELECT 'monthly_ride_summary' AS model, 'year' AS "column", CAST(count_if(year IS NULL) AS BIGINT) AS failures FROM monthly_ride_summary
UNION ALL SELECT 'monthly_ride_summary', 'month', CAST(count_if(month IS NULL) AS BIGINT) FROM monthly_ride_summary
UNION ALL SELECT 'comfort_summary', 'date', CAST(count_if(date IS NULL) AS BIGINT) FROM comfort_summary
UNION ALL SELECT 'comfort_summary', 'comfort_index', CAST(count_if(comfort_index IS NULL) AS BIGINT) FROM comfort_summary
