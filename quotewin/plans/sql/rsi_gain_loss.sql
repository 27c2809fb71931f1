-- Each row's previous close, gain and loss inside every 10/1-minute window and symbol.
WITH w AS (
    SELECT b.*, (epoch_us(b.ts) // 60000000 - t.i) * 60000000 AS ws
    FROM quote_bars b CROSS JOIN range(10) t(i)
), o AS (
    SELECT ws, symbol, quote_id, ts, close,
           CAST(row_number() OVER (PARTITION BY ws, symbol ORDER BY ts, poll_id, quote_id) AS INTEGER) AS rn,
           CASE WHEN symbol IS NOT NULL THEN
               lag(close) OVER (PARTITION BY ws, symbol ORDER BY ts, poll_id, quote_id) END AS prev_close
    FROM w
)
SELECT TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(ws) AS window_start,
       TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(ws + 600000000) AS window_end,
       symbol, rn, quote_id, ts, close, prev_close,
       CASE WHEN close - prev_close > 0 THEN close - prev_close ELSE 0.0 END AS gain,
       CASE WHEN close - prev_close < 0 THEN prev_close - close ELSE 0.0 END AS loss
FROM o
