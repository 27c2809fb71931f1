-- Landed bars whose symbol some watchlist entry names exactly, duplicates kept.
SELECT * FROM quote_bars q
WHERE q.symbol IN (SELECT symbol FROM watchlists WHERE symbol IS NOT NULL)
