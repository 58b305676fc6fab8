-- Per-location health of the current-conditions feed (DuckDB SQL).
WITH p AS (
    SELECT r.*, c.polled_at FROM parse_current_replies r JOIN current_polls c USING (poll_id)
), base AS (
    SELECT location_id, CAST(count(*) AS BIGINT) AS polls, CAST(count_if(NOT valid) AS BIGINT) AS invalid,
           CAST(max(floor((epoch_us(received_at) - epoch_us(polled_at)) / 1000000.0)) AS BIGINT) AS max_delay_seconds,
           CAST((epoch(max(polled_at)) - epoch(min(polled_at))) // 1800 + 1 - count(DISTINCT polled_at) AS BIGINT) AS missed_polls
    FROM p GROUP BY location_id
), rd AS (
    SELECT location_id, CAST(count(DISTINCT date) AS BIGINT) AS readings,
           CAST(count(*) - count(DISTINCT date) AS BIGINT) AS repeated
    FROM p WHERE valid GROUP BY location_id
), lt AS (
    SELECT location_id, CAST(count_if(date < prior) AS BIGINT) AS late FROM (
        SELECT location_id, date, max(date) OVER (PARTITION BY location_id ORDER BY received_at, poll_id
                                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
        FROM p WHERE valid) GROUP BY location_id
)
SELECT b.location_id, b.polls, b.invalid, coalesce(rd.readings, 0) AS readings, coalesce(rd.repeated, 0) AS repeated,
       coalesce(lt.late, 0) AS late, b.max_delay_seconds, b.missed_polls
FROM base b LEFT JOIN rd USING (location_id) LEFT JOIN lt USING (location_id)
