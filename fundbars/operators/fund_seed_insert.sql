-- Funds without a dimension row, added from their earliest snapshot with keys continuing in symbol order.
WITH firsts AS (
    SELECT * FROM fund_snapshots
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY snapshot_date, etf_name NULLS FIRST, category NULLS FIRST,
                                                           index_tracked NULLS FIRST, currency NULLS FIRST) = 1
), new AS (
    SELECT * FROM firsts WHERE symbol NOT IN (SELECT symbol FROM fund_versions)
), mk AS (
    SELECT coalesce(max(etf_key), 0) AS m FROM fund_versions
)
SELECT etf_key, symbol, etf_name, category, index_tracked, currency, valid_from, valid_to, is_current FROM fund_versions
UNION ALL
SELECT CAST(mk.m + row_number() OVER (ORDER BY symbol) AS BIGINT), symbol, etf_name, category, index_tracked, currency,
       snapshot_date, CAST(NULL AS DATE), true
FROM new CROSS JOIN mk
