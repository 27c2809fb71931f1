-- Mean close minus mean open per symbol in 10-minute windows sliding by 5 minutes, ranked.
WITH w AS (
    SELECT b.symbol, b.open, b.close, (epoch_us(b.ts) // 300000000 - t.i) * 300000000 AS ws
    FROM quote_bars b CROSS JOIN range(2) t(i)
), g AS (
    SELECT ws, symbol, avg(close) AS avg_close, avg(open) AS avg_open FROM w GROUP BY ws, symbol
)
SELECT TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(ws) AS window_start,
       TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(ws + 600000000) AS window_end,
       symbol, avg_close, avg_open, avg_close - avg_open AS profit,
       CAST(row_number() OVER (PARTITION BY ws ORDER BY avg_close - avg_open DESC NULLS LAST,
                                                    symbol ASC NULLS FIRST) AS INTEGER) AS rank
FROM g
