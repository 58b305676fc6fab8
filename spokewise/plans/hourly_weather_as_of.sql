-- The hourly table at midnight starting the last fetch day, from its history's versions (DuckDB SQL).
SELECT location_id, date, temp, temp_feel, humidity, rain, year, month, day, hour, day_temp_max, day_temp_min
FROM history_hourly_weather
WHERE valid_from <= (SELECT date_trunc('day', max(fetched_at)) FROM hourly_payloads)
  AND (valid_to IS NULL OR (SELECT date_trunc('day', max(fetched_at)) FROM hourly_payloads) < valid_to)
