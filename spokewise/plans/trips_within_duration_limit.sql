-- Clean trips of at most 1,500 minutes, in DuckDB SQL.
SELECT * FROM clean_trips WHERE duration <= 1500
