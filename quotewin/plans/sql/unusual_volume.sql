-- Mean minute volume of each window against the symbol's earlier days at that time.
WITH g AS (
    SELECT epoch_us(ts) // 600000000 * 600000000 AS ws, symbol, avg(volume) AS minute_volume
    FROM {bars_upsert_latest} GROUP BY ws, symbol HAVING count(volume) > 0
), t AS (
    SELECT *, timezone('America/New_York', TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(ws)) AS wall FROM g
)
SELECT TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(a.ws) AS window_start, TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(a.ws + 600000000) AS window_end,
       a.symbol, any_value(a.minute_volume) AS minute_volume, count(b.minute_volume) AS n_earlier, avg(b.minute_volume) AS usual_volume,
       any_value(a.minute_volume) / nullif(avg(b.minute_volume), 0) AS relative_volume
FROM t a LEFT JOIN t b ON a.symbol IS NOT DISTINCT FROM b.symbol AND CAST(a.wall AS TIME) = CAST(b.wall AS TIME) AND CAST(b.wall AS DATE) < CAST(a.wall AS DATE)
GROUP BY a.ws, a.symbol
