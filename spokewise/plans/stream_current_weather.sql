-- The current-weather table after the whole stream (DuckDB SQL).
SELECT * FROM current_weather_upsert
