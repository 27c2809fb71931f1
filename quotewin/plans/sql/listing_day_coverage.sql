-- Session minutes with a landed bar, for each listing and trading day since its listing.
WITH m AS (
    SELECT DISTINCT symbol, date_trunc('minute', timezone('America/New_York', ts)) AS t FROM quote_bars
), s AS (
    SELECT symbol, t, CAST(t AS DATE) AS day FROM m
    WHERE CAST(t AS TIME) >= TIME '09:30' AND CAST(t AS TIME) < TIME '16:00' AND isodow(t) <= 5
), c AS (
    SELECT symbol, day, count(*) AS n FROM s GROUP BY symbol, day
)
SELECT l.symbol, d.day, CAST(coalesce(n, 0) AS INTEGER) AS minutes_landed, coalesce(n, 0) / 390 AS coverage,
       coalesce(d.day > l.delisted_on AND n > 0, FALSE) AS landed_after_delisting
FROM listings l JOIN (SELECT DISTINCT day FROM s) d ON d.day >= l.listed_on LEFT JOIN c ON c.symbol = l.symbol AND c.day = d.day
