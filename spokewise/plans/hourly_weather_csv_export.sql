-- The hourly weather loaded back from its CSV export (DuckDB SQL).
SELECT * FROM hourly_weather
