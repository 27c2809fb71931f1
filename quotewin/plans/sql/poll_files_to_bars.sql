-- Typed bars from every poll line's object elements.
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
