-- Landed bars arriving more than 2 minutes after their tumbling 10-minute window ends.
WITH b AS (
    SELECT DISTINCT quote_id, symbol, ts, arrival_ts,
           (epoch_us(ts) // 600000000 + 1) * 600000000 AS we
    FROM quote_bars
)
SELECT quote_id, symbol, ts, arrival_ts,
       TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(we) AS window_end,
       (epoch_us(arrival_ts) - we) / 1e6 AS delay_seconds
FROM b WHERE epoch_us(arrival_ts) > we + 120000000
