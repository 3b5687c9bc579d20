-- One outcome label per distinct request; the first matching rule wins.
WITH req AS (
    SELECT DISTINCT ON (run_id, request_seq) run_id, request_seq, symbol, http_status, body
    FROM quote_payloads
), k AS (
    SELECT *, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN json_keys(body) END AS keys
    FROM req
)
SELECT run_id, request_seq, symbol,
       CASE WHEN http_status >= 400 THEN 'http_error'
            WHEN keys IS NULL THEN 'invalid'
            WHEN list_contains(keys, 'Note') OR list_contains(keys, 'Information') THEN 'rate_limited'
            WHEN list_contains(keys, 'Error Message') THEN 'api_error'
            WHEN NOT list_contains(keys, 'Time Series (Daily)') THEN 'invalid'
            ELSE 'ok' END AS status
FROM k
