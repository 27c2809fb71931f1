-- Landed and vendor bars matched by symbol and minute, counted by exchange day.
WITH a AS (SELECT * FROM {bars_upsert_latest}), b AS (SELECT * FROM {vendor_bar_history}), j AS (
    SELECT coalesce(a.symbol, b.symbol) AS symbol,
           CAST(timezone('America/New_York', coalesce(a.ts, b.ts)) AS DATE) AS day,
           a.arrival_ts IS NOT NULL AS x, b.response_id IS NOT NULL AS y,
           (a.open, a.high, a.low, a.close, a.volume) IS DISTINCT FROM (b.open, b.high, b.low, b.close, b.volume) AS differs,
           abs(a.close - b.close) AS gap
    FROM a FULL OUTER JOIN b ON a.symbol = b.symbol AND a.ts = b.ts
)
SELECT symbol, day, count(*) FILTER (x AND y) AS n_both, count(*) FILTER (x AND NOT y) AS n_landed_only,
       count(*) FILTER (y AND NOT x) AS n_vendor_only, count(*) FILTER (x AND y AND differs) AS n_differing, max(gap) AS max_close_gap
FROM j GROUP BY symbol, day
