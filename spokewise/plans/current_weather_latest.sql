-- One row per location: its last-arriving valid reply (DuckDB SQL).
SELECT location_id, date, temp, temp_feel, humidity, rain, year, month, day, hour
FROM parse_current_replies WHERE valid
QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY received_at DESC, poll_id DESC) = 1
