-- The rank-1 row of every tumbling 10-minute volume ranking window.
WITH g AS (
    SELECT epoch_us(ts) // 600000000 * 600000000 AS ws, symbol, CAST(sum(volume) AS BIGINT) AS total_volume
    FROM quote_bars GROUP BY ws, symbol
), r AS (
    SELECT *, row_number() OVER (PARTITION BY ws ORDER BY total_volume DESC NULLS LAST, symbol ASC NULLS FIRST) AS rk
    FROM g
)
SELECT TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(ws) AS window_start,
       TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(ws + 600000000) AS window_end,
       symbol, total_volume
FROM r WHERE rk = 1
