-- Extracted rows per export month and months of lag behind the start month, in DuckDB SQL.
SELECT source_month,
       CAST(CAST(substr(source_month, 1, 4) AS INTEGER) * 12 + CAST(substr(source_month, 5, 2) AS INTEGER)
            - (year(s_ts) * 12 + month(s_ts)) AS INTEGER) AS lag,
       CAST(count(*) AS BIGINT) AS "rows"
FROM flagged_rides WHERE s_status = 'ok'
GROUP BY ALL
