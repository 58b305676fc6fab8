-- Every extracted row's trip times parsed and classified, in DuckDB SQL.
SELECT ride_id, s_ts AS started_ts, e_ts AS ended_ts, s_status AS started_status, e_status AS ended_status
FROM flagged_rides
