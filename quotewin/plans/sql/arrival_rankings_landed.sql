-- The four analyses with each landed row in the windows holding its arrival_ts; RSI
-- still orders a symbol's rows by ts, poll_id, quote_id inside each window.
WITH w5 AS (
    SELECT b.symbol, b.open, b.close, (epoch_us(b.arrival_ts) // 300000000 - t.i) * 300000000 AS ws
    FROM quote_bars b CROSS JOIN range(2) t(i)
), m5 AS (
    SELECT ws, symbol, avg(close) AS avg_close, avg(open) AS avg_open FROM w5 GROUP BY ws, symbol
), w1 AS (
    SELECT b.*, (epoch_us(b.arrival_ts) // 60000000 - t.i) * 60000000 AS ws
    FROM quote_bars b CROSS JOIN range(10) t(i)
), gate AS (
    SELECT ws FROM w1 GROUP BY ws HAVING count(DISTINCT poll_id) >= 10
), o AS (
    SELECT ws, symbol, close,
           CASE WHEN symbol IS NOT NULL THEN
               lag(close) OVER (PARTITION BY ws, symbol ORDER BY ts, poll_id, quote_id) END AS prev
    FROM w1 WHERE ws IN (SELECT ws FROM gate)
), g AS (
    SELECT ws, symbol,
           avg(CASE WHEN close - prev > 0 THEN close - prev ELSE 0.0 END) AS ag,
           avg(CASE WHEN close - prev < 0 THEN prev - close ELSE 0.0 END) AS al
    FROM o GROUP BY ws, symbol
), v AS (
    SELECT epoch_us(arrival_ts) // 600000000 * 600000000 AS ws, symbol,
           CAST(sum(volume) AS BIGINT) AS total_volume
    FROM quote_bars GROUP BY ws, symbol
), u AS (
    SELECT 'sma' AS analysis, ws, symbol, avg_close AS value FROM m5
    UNION ALL SELECT 'mps', ws, symbol, avg_close - avg_open FROM m5
    UNION ALL SELECT 'rsi', ws, symbol,
                     CASE WHEN ag = 0 THEN 0.0 WHEN al = 0 THEN 100.0 ELSE 100.0 - 100.0 / (1.0 + ag / al) END FROM g
    UNION ALL SELECT 'hvt', ws, symbol, CAST(total_volume AS DOUBLE) FROM v
)
SELECT analysis,
       TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(ws) AS window_start,
       TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(ws + 600000000) AS window_end,
       symbol, value,
       CAST(row_number() OVER (PARTITION BY analysis, ws ORDER BY value DESC NULLS LAST,
                                                              symbol ASC NULLS FIRST) AS INTEGER) AS rank
FROM u
