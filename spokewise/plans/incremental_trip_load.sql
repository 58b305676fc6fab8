-- The table after the last export month: the clean trips (DuckDB SQL).
SELECT * FROM clean_trips
