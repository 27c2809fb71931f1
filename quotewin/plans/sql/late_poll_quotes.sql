-- Poll quotes landing more than 2 minutes after their tumbling 10-minute window ends.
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
), b AS (
    SELECT file_path, line_no, pos, modified_ts AS arrival_ts,
           json_extract_string(elem, '$.symbol') AS symbol,
           CASE WHEN regexp_full_match(json_extract_string(elem, '$.timestamp'),
                                       '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN timezone('America/New_York',
                              try_strptime(json_extract_string(elem, '$.timestamp'), '%Y-%m-%d %H:%M:%S')) END AS ts
    FROM e WHERE json_type(elem) = 'OBJECT'
), w AS (
    SELECT *, (epoch_us(ts) // 600000000 + 1) * 600000000 AS we FROM b WHERE ts IS NOT NULL
)
SELECT file_path, line_no, CAST(pos AS INTEGER) AS position, symbol, ts, arrival_ts,
       TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(we) AS window_end,
       (epoch_us(arrival_ts) - we) / 1e6 AS delay_seconds
FROM w WHERE epoch_us(arrival_ts) > we + 120000000
