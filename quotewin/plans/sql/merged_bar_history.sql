-- Each symbol minute of three sources at its latest arrival.
WITH c AS (
    SELECT symbol AS s, ts, open, high, low, close, volume, arrival_ts, 'table' AS source, 2 AS prio,
           '' AS path, poll_id AS i, quote_id AS j FROM quote_bars
    UNION ALL
    SELECT symbol, ts, open, high, low, close, volume, arrival_ts, 'file', 1, file_path, line_no, position FROM {poll_files_to_bars}
    UNION ALL
    SELECT symbol, ts, open, high, low, close, volume, requested_ts, 'vendor', 3, '', response_id, 0 FROM {flatten_vendor_responses}
), n AS (
    SELECT upper(trim(s, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS symbol, * EXCLUDE (s) FROM c WHERE ts IS NOT NULL
), k AS (
    SELECT symbol, ts, CAST(count(DISTINCT source) AS INTEGER) AS n_sources FROM n WHERE symbol <> '' GROUP BY symbol, ts
), best AS (
    SELECT * FROM n WHERE symbol <> ''
    QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY arrival_ts DESC, prio DESC, path DESC, i DESC, j DESC) = 1
)
SELECT symbol, ts, open, high, low, close, volume, arrival_ts, source, n_sources FROM best JOIN k USING (symbol, ts)
