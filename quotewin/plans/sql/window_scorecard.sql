-- All four metrics per tumbling 10-minute window and symbol; RSI only in gated windows.
WITH b AS (
    SELECT *, epoch_us(ts) // 600000000 * 600000000 AS ws FROM quote_bars
), gate AS (
    SELECT ws, count(DISTINCT poll_id) >= 10 AS passes FROM b GROUP BY ws
), o AS (
    SELECT ws, symbol, close,
           CASE WHEN symbol IS NOT NULL THEN
               lag(close) OVER (PARTITION BY ws, symbol ORDER BY ts, poll_id, quote_id) END AS prev
    FROM b
), m AS (
    SELECT ws, symbol,
           avg(CASE WHEN close - prev > 0 THEN close - prev ELSE 0.0 END) AS ag,
           avg(CASE WHEN close - prev < 0 THEN prev - close ELSE 0.0 END) AS al
    FROM o GROUP BY ws, symbol
), a AS (
    SELECT ws, symbol, avg(close) AS avg_closing_price, avg(close) - avg(open) AS profit,
           CAST(sum(volume) AS BIGINT) AS total_volume
    FROM b GROUP BY ws, symbol
)
SELECT TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(a.ws) AS window_start,
       TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(a.ws + 600000000) AS window_end,
       a.symbol, a.avg_closing_price, a.profit,
       CASE WHEN g.passes THEN
           CASE WHEN m.ag = 0 THEN 0.0 WHEN m.al = 0 THEN 100.0 ELSE 100.0 - 100.0 / (1.0 + m.ag / m.al) END
       END AS rsi,
       a.total_volume
FROM a JOIN gate g ON a.ws = g.ws
JOIN m ON a.ws = m.ws AND a.symbol IS NOT DISTINCT FROM m.symbol
