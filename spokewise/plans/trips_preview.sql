-- The five clean trips with the smallest ride_id, in DuckDB SQL.
SELECT * FROM clean_trips ORDER BY ride_id LIMIT 5
