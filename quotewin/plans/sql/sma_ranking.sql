-- Mean close per symbol in 10-minute windows sliding by 5 minutes, ranked.
-- Each row is copied into the two windows that hold it; starts count from the epoch.
WITH w AS (
    SELECT b.symbol, b.close, (epoch_us(b.ts) // 300000000 - t.i) * 300000000 AS ws
    FROM quote_bars b CROSS JOIN range(2) t(i)
), g AS (
    SELECT ws, symbol, avg(close) AS avg_closing_price FROM w GROUP BY ws, symbol
)
SELECT TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(ws) AS window_start,
       TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(ws + 600000000) AS window_end,
       symbol, avg_closing_price,
       CAST(row_number() OVER (PARTITION BY ws ORDER BY avg_closing_price DESC NULLS LAST,
                                                    symbol ASC NULLS FIRST) AS INTEGER) AS rank
FROM g
