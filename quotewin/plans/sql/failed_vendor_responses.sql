-- Stored vendor replies that carry no bar, with the reason.
WITH r AS (
    SELECT response_id, poll_id, symbol, http_status, payload,
           trim(payload, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS t
    FROM vendor_responses
), o AS (
    SELECT *, CASE WHEN json_valid(t) AND json_type(t) = 'OBJECT' THEN t::JSON END AS obj FROM r
), k AS (
    SELECT *, list_filter(json_keys(obj),
                          lambda x: starts_with(x, 'Time')
                                    AND json_type(json_extract(obj, '$."' || x || '"')) = 'OBJECT')[1] AS sk
    FROM o
), s AS (
    SELECT *,
           CASE WHEN payload IS NULL THEN 'no_body'
                WHEN obj IS NULL THEN 'not_json'
                WHEN sk IS NULL THEN 'no_series'
                WHEN len(json_keys(json_extract(obj, '$."' || sk || '"'))) = 0 THEN 'empty_series' END AS reason
    FROM k
)
SELECT response_id, poll_id, symbol, http_status, reason FROM s WHERE reason IS NOT NULL
