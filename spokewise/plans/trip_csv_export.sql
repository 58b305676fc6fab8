-- The clean trips read back from their CSV export (DuckDB SQL).
SELECT * FROM clean_trips
