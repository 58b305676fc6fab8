-- Rows at each cleaning stage, in DuckDB SQL.
WITH per_key AS (
    SELECT ride_id, count(*) AS n,
           count_if(NOT has_missing AND (s_ts IS NULL OR e_ts IS NULL)) AS n_malformed,
           count_if(complete) AS n_complete
    FROM flagged_rides GROUP BY ride_id
), t AS (
    SELECT CAST(sum(n) AS BIGINT) AS r, CAST(sum(n_malformed) AS BIGINT) AS m,
           CAST(sum(n_complete) AS BIGINT) AS c, CAST(count_if(n_complete = 1) AS BIGINT) AS u
    FROM per_key
)
SELECT 'read' AS stage, r AS "rows" FROM t
UNION ALL SELECT 'malformed', m FROM t
UNION ALL SELECT 'complete', c FROM t
UNION ALL SELECT 'unique', u FROM t
