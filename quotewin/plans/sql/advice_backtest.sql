-- Returns over the next ten minutes of each window's most profitable and most traded symbol.
WITH b AS (
    SELECT symbol, ts, close FROM {bars_upsert_latest}
), w AS (
    SELECT DISTINCT symbol, (epoch_us(ts) // 300000000 - t.i) * 300000000 AS ws FROM b CROSS JOIN range(2) t(i)
), p AS (
    SELECT w.ws, w.symbol,
           arg_max(close, ts) FILTER (close IS NOT NULL AND epoch_us(ts) < ws + 600000000) AS entry_price,
           arg_max(close, ts) FILTER (close IS NOT NULL AND epoch_us(ts) >= ws + 600000000) AS exit_price
    FROM w JOIN b ON w.symbol IS NOT DISTINCT FROM b.symbol AND epoch_us(ts) >= ws AND epoch_us(ts) < ws + 1200000000
    GROUP BY w.ws, w.symbol
), r AS (
    SELECT *, 100 * (exit_price / nullif(entry_price, 0) - 1) AS return_pct FROM p
), m AS (
    SELECT ws, avg(return_pct) AS market_return_pct FROM r GROUP BY ws
), picks AS (
    SELECT 'mps' AS analysis, window_start, window_end, symbol FROM {profit_leader}
    UNION ALL SELECT 'hvt', window_start, window_end, symbol FROM {volume_leader}
)
SELECT analysis, window_start, window_end, k.symbol, entry_price, exit_price, return_pct, market_return_pct
FROM picks k JOIN r ON epoch_us(k.window_start) = r.ws AND k.symbol IS NOT DISTINCT FROM r.symbol JOIN m ON m.ws = r.ws
