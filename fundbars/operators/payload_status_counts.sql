-- Responses per landing day and outcome; copies of a file count once.
WITH req AS (
    SELECT DISTINCT ON (run_id, request_seq) run_id, request_seq, http_status, body, landed_at
    FROM quote_payloads
), k AS (
    SELECT *, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN json_keys(body) END AS keys
    FROM req
), s AS (
    SELECT CAST(landed_at AS DATE) AS landed_date,
           CASE WHEN http_status >= 400 THEN 'http_error'
                WHEN keys IS NULL THEN 'invalid'
                WHEN list_contains(keys, 'Note') OR list_contains(keys, 'Information') THEN 'rate_limited'
                WHEN list_contains(keys, 'Error Message') THEN 'api_error'
                WHEN NOT list_contains(keys, 'Time Series (Daily)') THEN 'invalid'
                ELSE 'ok' END AS status
    FROM k
)
SELECT landed_date, status, CAST(count(*) AS BIGINT) AS payloads
FROM s
GROUP BY landed_date, status
