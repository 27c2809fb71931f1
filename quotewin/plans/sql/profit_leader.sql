-- The rank-1 row of every 10/5-minute profit ranking window.
WITH w AS (
    SELECT b.symbol, b.open, b.close, (epoch_us(b.ts) // 300000000 - t.i) * 300000000 AS ws
    FROM quote_bars b CROSS JOIN range(2) t(i)
), g AS (
    SELECT ws, symbol, avg(close) AS avg_close, avg(open) AS avg_open, avg(close) - avg(open) AS profit
    FROM w GROUP BY ws, symbol
), r AS (
    SELECT *, row_number() OVER (PARTITION BY ws ORDER BY profit DESC NULLS LAST, symbol ASC NULLS FIRST) AS rk
    FROM g
)
SELECT TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(ws) AS window_start,
       TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(ws + 600000000) AS window_end,
       symbol, avg_close, avg_open, profit
FROM r WHERE rk = 1
