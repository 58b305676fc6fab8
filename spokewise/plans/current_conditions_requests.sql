-- One current-conditions request per site: 'lat,lon' in shortest decimal form (DuckDB SQL).
SELECT site_id, CAST(latitude AS VARCHAR) || ',' || CAST(longitude AS VARCHAR) AS query FROM weather_sites
