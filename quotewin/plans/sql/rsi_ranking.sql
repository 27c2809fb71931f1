-- RSI per symbol in 10-minute windows sliding by 1 minute, for windows with at least
-- 10 distinct polls, from each row's previous close inside its window and symbol.
WITH w AS (
    SELECT b.*, (epoch_us(b.ts) // 60000000 - t.i) * 60000000 AS ws
    FROM quote_bars b CROSS JOIN range(10) t(i)
), gate AS (
    SELECT ws FROM w GROUP BY ws HAVING count(DISTINCT poll_id) >= 10
), o AS (
    SELECT ws, symbol, close,
           CASE WHEN symbol IS NOT NULL THEN
               lag(close) OVER (PARTITION BY ws, symbol ORDER BY ts, poll_id, quote_id) END AS prev
    FROM w WHERE ws IN (SELECT ws FROM gate)
), m AS (
    SELECT ws, symbol,
           avg(CASE WHEN close - prev > 0 THEN close - prev ELSE 0.0 END) AS ag,
           avg(CASE WHEN close - prev < 0 THEN prev - close ELSE 0.0 END) AS al
    FROM o GROUP BY ws, symbol
), s AS (
    SELECT ws, symbol,
           CASE WHEN ag = 0 THEN 0.0 WHEN al = 0 THEN 100.0 ELSE 100.0 - 100.0 / (1.0 + ag / al) END AS rsi
    FROM m
)
SELECT TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(ws) AS window_start,
       TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(ws + 600000000) AS window_end,
       symbol, rsi,
       CAST(row_number() OVER (PARTITION BY ws ORDER BY rsi DESC NULLS LAST,
                                                    symbol ASC NULLS FIRST) AS INTEGER) AS rank
FROM s
