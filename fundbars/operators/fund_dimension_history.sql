-- Every fund version in order of its start, with the names of the attributes that changed.
WITH v AS (
    SELECT *, row_number() OVER w AS version_no,
           lag(etf_name) OVER w AS p_name, lag(category) OVER w AS p_category,
           lag(index_tracked) OVER w AS p_index, lag(currency) OVER w AS p_currency
    FROM fund_versions WINDOW w AS (PARTITION BY symbol ORDER BY valid_from, etf_key)
)
SELECT symbol, CAST(version_no AS INTEGER) AS version_no, etf_key, valid_from, valid_to, is_current,
       CASE WHEN version_no > 1 THEN concat_ws(',',
           CASE WHEN etf_name IS DISTINCT FROM p_name THEN 'etf_name' END,
           CASE WHEN category IS DISTINCT FROM p_category THEN 'category' END,
           CASE WHEN index_tracked IS DISTINCT FROM p_index THEN 'index_tracked' END,
           CASE WHEN currency IS DISTINCT FROM p_currency THEN 'currency' END) END AS changed
FROM v
