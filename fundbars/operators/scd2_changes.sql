-- Each fund of the latest snapshot against its current versions: new, changed or unchanged.
WITH latest AS (
    SELECT * FROM fund_snapshots WHERE snapshot_date = (SELECT max(snapshot_date) FROM fund_snapshots)
), pick AS (
    SELECT * FROM latest
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY etf_name NULLS FIRST, category NULLS FIRST,
                                                           index_tracked NULLS FIRST, currency NULLS FIRST) = 1
), lab AS (
    SELECT p.symbol, count(v.etf_key) AS n,
           bool_or(v.etf_key IS NOT NULL AND NOT (p.etf_name IS NOT DISTINCT FROM v.etf_name
                                                 AND p.category IS NOT DISTINCT FROM v.category
                                                 AND p.index_tracked IS NOT DISTINCT FROM v.index_tracked
                                                 AND p.currency IS NOT DISTINCT FROM v.currency)) AS differs
    FROM pick p LEFT JOIN fund_versions v ON v.symbol = p.symbol AND v.is_current IS TRUE
    GROUP BY p.symbol
)
SELECT symbol, CASE WHEN n = 0 THEN 'new' WHEN differs THEN 'changed' ELSE 'unchanged' END AS change
FROM lab
