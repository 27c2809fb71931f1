-- Tumbling 10-minute volume ranking over each bar's latest revision.
WITH k AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol, ts
                                     ORDER BY arrival_ts DESC, poll_id DESC, quote_id DESC) AS rk
        FROM quote_bars
    ) WHERE rk = 1
), g AS (
    SELECT epoch_us(ts) // 600000000 * 600000000 AS ws, symbol, CAST(sum(volume) AS BIGINT) AS total_volume
    FROM k GROUP BY ws, symbol
)
SELECT TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(ws) AS window_start,
       TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(ws + 600000000) AS window_end,
       symbol, total_volume,
       CAST(row_number() OVER (PARTITION BY ws ORDER BY total_volume DESC NULLS LAST,
                                                    symbol ASC NULLS FIRST) AS INTEGER) AS rank
FROM g
