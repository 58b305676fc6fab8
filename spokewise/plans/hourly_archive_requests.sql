-- One archive request per site for the default range of months, 2021-10 to 2024-10 (DuckDB SQL).
SELECT site_id, latitude, longitude, DATE '2021-10-01' AS start_date, DATE '2024-10-31' AS end_date,
       'temperature_2m,relative_humidity_2m,apparent_temperature,rain' AS variables, 'fahrenheit' AS temperature_unit
FROM weather_sites
