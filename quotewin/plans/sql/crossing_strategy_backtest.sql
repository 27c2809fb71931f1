-- Trades from each buy signal to the next signal, at four lengths of the moving average.
WITH bars AS (
    SELECT * FROM quote_bars WHERE quote_id NOT IN (SELECT quote_id FROM {inconsistent_bars})
), w AS (
    SELECT n.m, b.symbol, b.close, b.ts, b.poll_id, b.quote_id, (epoch_us(b.ts) // 300000000 - t.i) * 300000000 AS ws
    FROM bars b CROSS JOIN (VALUES (10), (20), (30), (60)) n(m) CROSS JOIN range(12) t(i) WHERE t.i < n.m // 5
), g AS (
    SELECT m, ws, symbol, avg(close) AS mean,
           arg_max(close, (ts, poll_id, quote_id)) FILTER (close IS NOT NULL) AS last_close
    FROM w GROUP BY m, ws, symbol
), s AS (
    SELECT *, last_close > mean AS above FROM g WHERE abs(last_close - mean) > 1e-9 * mean
), c AS (
    SELECT * FROM s QUALIFY above <> lag(above) OVER (PARTITION BY m, symbol ORDER BY ws)
), t AS (
    SELECT *, lead(last_close) OVER (PARTITION BY m, symbol ORDER BY ws) AS sold FROM c
)
SELECT m AS window_minutes, symbol, count(*) AS n_trades, count(*) FILTER (sold > last_close) AS n_gains,
       product(sold / last_close) AS growth, arg_max(sold, ws) / arg_min(last_close, ws) AS hold_growth
FROM t WHERE above AND sold IS NOT NULL GROUP BY m, symbol
