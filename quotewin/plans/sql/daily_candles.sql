-- First open, extremes, last close and volume of each symbol and exchange day.
WITH g AS (
    SELECT symbol, CAST(timezone('America/New_York', ts) AS DATE) AS day,
           arg_min(open, ts) FILTER (open IS NOT NULL) AS open, max(high) AS high, min(low) AS low,
           arg_max(close, ts) FILTER (close IS NOT NULL) AS close, CAST(sum(volume) AS BIGINT) AS volume, count(*) AS n_bars
    FROM {bars_upsert_latest} GROUP BY ALL
), p AS (
    SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY day) AS previous_close FROM g
)
SELECT *, 100 * (close / nullif(previous_close, 0) - 1) AS change_pct FROM p
