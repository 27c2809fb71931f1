-- Every poll line split into one row per object element, fields kept as text.
-- A trimmed line that is a JSON array gives its object elements at their 0-based
-- positions; a bare JSON object gives one row at position 0.
WITH l AS (
    SELECT file_path, line_no,
           trim(value, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS t
    FROM poll_lines
), v AS (
    SELECT *, CASE WHEN json_valid(t) THEN json_type(t) END AS jt FROM l
), e AS (
    SELECT file_path, line_no, pos, json_extract(t, '$[' || pos || ']') AS elem
    FROM (SELECT *, unnest(range(CAST(json_array_length(t) AS BIGINT))) AS pos FROM v WHERE jt = 'ARRAY')
    UNION ALL
    SELECT file_path, line_no, 0 AS pos, t::JSON AS elem FROM v WHERE jt = 'OBJECT'
)
SELECT file_path, line_no, CAST(pos AS INTEGER) AS position,
       json_extract_string(elem, '$.symbol') AS symbol,
       json_extract_string(elem, '$.timestamp') AS timestamp,
       json_extract_string(elem, '$.priceData.open') AS open,
       json_extract_string(elem, '$.priceData.high') AS high,
       json_extract_string(elem, '$.priceData.low') AS low,
       json_extract_string(elem, '$.priceData.close') AS close,
       json_extract_string(elem, '$.priceData.volume') AS volume
FROM e WHERE json_type(elem) = 'OBJECT'
