-- Symbol texts of landed bars that match no listed symbol.
SELECT symbol, count(*) AS n_rows, min(ts) AS first_ts, max(ts) AS last_ts
FROM quote_bars
WHERE symbol IS NOT NULL AND symbol NOT IN (SELECT symbol FROM listings)
GROUP BY symbol
