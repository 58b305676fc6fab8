-- The comfort summary after the whole stream (DuckDB SQL).
SELECT * FROM comfort_summary
