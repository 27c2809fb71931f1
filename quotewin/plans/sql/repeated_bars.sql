-- Symbol minutes landed more than once.
SELECT symbol, ts, count(*) AS n_rows, count(DISTINCT poll_id) AS n_polls,
       count(DISTINCT (open, high, low, close, volume)) AS n_versions,
       min(arrival_ts) AS first_arrival, max(arrival_ts) AS last_arrival
FROM quote_bars GROUP BY symbol, ts HAVING count(*) > 1
