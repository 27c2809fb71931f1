-- Each (symbol, ts) at its latest revision: greatest arrival_ts, then poll_id, then quote_id.
SELECT quote_id, poll_id, collector, symbol, ts, open, high, low, close, volume, arrival_ts
FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, ts
                                 ORDER BY arrival_ts DESC, poll_id DESC, quote_id DESC) AS rk
    FROM quote_bars
) WHERE rk = 1
