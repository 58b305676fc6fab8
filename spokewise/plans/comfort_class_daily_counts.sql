-- Readings per location, local day and comfort class (DuckDB SQL).
SELECT location_id, CAST(date AS DATE) AS day, comfort_index, CAST(count(*) AS BIGINT) AS readings
FROM comfort_summary GROUP BY ALL
