-- The four analyses over the bars parsed from the poll lines, windowed by bar time; a
-- poll is a line (file_path, line_no), and bars order by ts, file_path, line_no, position.
WITH pb AS (
    WITH l AS (
        SELECT file_path, line_no, modified_ts,
               trim(value, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS t
        FROM poll_lines
    ), v AS (
        SELECT *, CASE WHEN json_valid(t) THEN json_type(t) END AS jt FROM l
    ), e AS (
        SELECT file_path, line_no, modified_ts, pos, json_extract(t, '$[' || pos || ']') AS elem
        FROM (SELECT *, unnest(range(CAST(json_array_length(t) AS BIGINT))) AS pos FROM v WHERE jt = 'ARRAY')
        UNION ALL
        SELECT file_path, line_no, modified_ts, 0 AS pos, t::JSON AS elem FROM v WHERE jt = 'OBJECT'
    ), q AS (
        SELECT file_path, line_no, modified_ts, pos,
               json_extract_string(elem, '$.symbol') AS symbol,
               json_extract_string(elem, '$.timestamp') AS tstext,
               trim(json_extract_string(elem, '$.priceData.open'), chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS o,
               trim(json_extract_string(elem, '$.priceData.high'), chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS h,
               trim(json_extract_string(elem, '$.priceData.low'), chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS lo,
               trim(json_extract_string(elem, '$.priceData.close'), chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS c,
               trim(json_extract_string(elem, '$.priceData.volume'), chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS vol
        FROM e WHERE json_type(elem) = 'OBJECT'
    )
    SELECT file_path, line_no, CAST(pos AS INTEGER) AS position, symbol,
           CASE WHEN regexp_full_match(tstext, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN timezone('America/New_York', try_strptime(tstext, '%Y-%m-%d %H:%M:%S')) END AS ts,
           CASE WHEN regexp_full_match(o, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(o AS DOUBLE) END AS open,
           CASE WHEN regexp_full_match(h, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(h AS DOUBLE) END AS high,
           CASE WHEN regexp_full_match(lo, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(lo AS DOUBLE) END AS low,
           CASE WHEN regexp_full_match(c, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(c AS DOUBLE) END AS close,
           CASE WHEN regexp_full_match(vol, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
                THEN TRY_CAST(regexp_extract(vol, '^([+-]?)', 1)
                              || coalesce(nullif(regexp_extract(vol, '^[+-]?([0-9]*)', 1), ''), '0') AS BIGINT) END AS volume,
           modified_ts AS arrival_ts
    FROM q
), w5 AS (
    SELECT b.symbol, b.open, b.close, (epoch_us(b.ts) // 300000000 - t.i) * 300000000 AS ws
    FROM pb b CROSS JOIN range(2) t(i) WHERE b.ts IS NOT NULL
), m5 AS (
    SELECT ws, symbol, avg(close) AS avg_close, avg(open) AS avg_open FROM w5 GROUP BY ws, symbol
), w1 AS (
    SELECT b.*, (epoch_us(b.ts) // 60000000 - t.i) * 60000000 AS ws
    FROM pb b CROSS JOIN range(10) t(i) WHERE b.ts IS NOT NULL
), gate AS (
    SELECT ws FROM w1 GROUP BY ws HAVING count(DISTINCT (file_path, line_no)) >= 10
), o AS (
    SELECT ws, symbol, close,
           CASE WHEN symbol IS NOT NULL THEN
               lag(close) OVER (PARTITION BY ws, symbol ORDER BY ts, file_path, line_no, position) END AS prev
    FROM w1 WHERE ws IN (SELECT ws FROM gate)
), g AS (
    SELECT ws, symbol,
           avg(CASE WHEN close - prev > 0 THEN close - prev ELSE 0.0 END) AS ag,
           avg(CASE WHEN close - prev < 0 THEN prev - close ELSE 0.0 END) AS al
    FROM o GROUP BY ws, symbol
), v AS (
    SELECT epoch_us(ts) // 600000000 * 600000000 AS ws, symbol, CAST(sum(volume) AS BIGINT) AS total_volume
    FROM pb WHERE ts IS NOT NULL GROUP BY ws, symbol
), u AS (
    SELECT 'sma' AS analysis, ws, symbol, avg_close AS value FROM m5
    UNION ALL SELECT 'mps', ws, symbol, avg_close - avg_open FROM m5
    UNION ALL SELECT 'rsi', ws, symbol,
                     CASE WHEN ag = 0 THEN 0.0 WHEN al = 0 THEN 100.0 ELSE 100.0 - 100.0 / (1.0 + ag / al) END FROM g
    UNION ALL SELECT 'hvt', ws, symbol, CAST(total_volume AS DOUBLE) FROM v
), r AS (
    SELECT analysis, ws, symbol, value,
           CAST(row_number() OVER (PARTITION BY analysis, ws ORDER BY value DESC NULLS LAST,
                                                                  symbol ASC NULLS FIRST) AS INTEGER) AS rank
    FROM u
)
SELECT analysis, TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(ws) AS window_start,
       TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(ws + 600000000) AS window_end, symbol, value, rank FROM r
