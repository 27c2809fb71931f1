-- Distinct polls and rows of every 10-minute window sliding by 1 minute.
WITH w AS (
    SELECT b.poll_id, (epoch_us(b.ts) // 60000000 - t.i) * 60000000 AS ws
    FROM quote_bars b CROSS JOIN range(10) t(i)
)
SELECT TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(ws) AS window_start,
       TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(ws + 600000000) AS window_end,
       count(DISTINCT poll_id) AS n_polls, count(*) AS n_rows, count(DISTINCT poll_id) >= 10 AS passes
FROM w GROUP BY ws
