-- Placeholder versions of funds with bars but no dimension row, after the seeds from snapshots.
WITH seeds AS (
    SELECT count(DISTINCT symbol) AS n FROM fund_snapshots WHERE symbol NOT IN (SELECT symbol FROM fund_versions)
), unknown AS (
    SELECT symbol, min(price_date) AS valid_from FROM price_bars
    WHERE symbol NOT IN (SELECT symbol FROM fund_versions) AND symbol NOT IN (SELECT symbol FROM fund_snapshots)
    GROUP BY symbol
)
SELECT CAST((SELECT coalesce(max(etf_key), 0) FROM fund_versions) + (SELECT n FROM seeds) + row_number() OVER (ORDER BY symbol) AS BIGINT) AS etf_key,
       symbol, symbol AS etf_name, 'Unknown' AS category, CAST(NULL AS VARCHAR) AS index_tracked, 'USD' AS currency,
       valid_from, CAST(NULL AS DATE) AS valid_to, TRUE AS is_current
FROM unknown
