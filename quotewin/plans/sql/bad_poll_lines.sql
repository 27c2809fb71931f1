-- Poll lines that give no quote: 'empty' for the empty array, 'invalid' otherwise.
WITH l AS (
    SELECT file_path, line_no, modified_ts, value,
           trim(value, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS t
    FROM poll_lines
), v AS (
    SELECT *, CASE WHEN json_valid(t) THEN json_type(t) END AS jt FROM l
), n AS (
    SELECT *,
           CASE WHEN jt = 'OBJECT' THEN 1
                WHEN jt = 'ARRAY' THEN len(list_filter(CAST(json_extract(t, '$[*]') AS JSON[]),
                                                       lambda x: json_type(x) = 'OBJECT'))
                ELSE 0 END AS n_objects
    FROM v
)
SELECT file_path, line_no, modified_ts,
       CASE WHEN jt = 'ARRAY' AND json_array_length(t) = 0 THEN 'empty' ELSE 'invalid' END AS reason,
       value
FROM n WHERE n_objects = 0
