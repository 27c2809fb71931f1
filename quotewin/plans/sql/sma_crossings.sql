-- Windows in which a symbol's last close turns to the other side of the mean close.
WITH w AS (
    SELECT b.symbol, b.close, b.ts, b.poll_id, b.quote_id, (epoch_us(b.ts) // 300000000 - t.i) * 300000000 AS ws
    FROM quote_bars b CROSS JOIN range(2) t(i)
), g AS (
    SELECT ws, symbol, avg(close) AS avg_closing_price FROM w GROUP BY ws, symbol
), l AS (
    SELECT ws, symbol, close AS last_close FROM w WHERE close IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ws, symbol ORDER BY ts DESC, poll_id DESC, quote_id DESC) = 1
), s AS (
    SELECT g.ws, g.symbol, last_close, avg_closing_price,
           CASE WHEN last_close > avg_closing_price THEN 'buy' ELSE 'sell' END AS signal
    FROM g JOIN l ON g.ws = l.ws AND g.symbol IS NOT DISTINCT FROM l.symbol
    WHERE abs(last_close - avg_closing_price) > 1e-9 * avg_closing_price
)
SELECT TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(ws) AS window_start, TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(ws + 600000000) AS window_end,
       symbol, last_close, avg_closing_price, signal
FROM s QUALIFY signal <> lag(signal) OVER (PARTITION BY symbol ORDER BY ws)
