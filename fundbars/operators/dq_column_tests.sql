-- The nine column tests on staging and fact; accepted symbols are those of fund_versions.
WITH stg AS (
    SELECT *,
           CAST(close - open AS DECIMAL(13,4)) AS daily_change,
           CAST(CASE WHEN o4 = 0 THEN NULL
                     ELSE CAST(sign(ch4) * sign(o4) * ((2 * abs(ch4) * 1000000 + abs(o4)) // (2 * abs(o4))) AS DECIMAL(18,0)) * 0.0001
                END AS DECIMAL(18,4)) AS daily_change_pct,
           CAST(high - low AS DECIMAL(13,4)) AS daily_spread,
           CAST(CASE WHEN c4 = 0 THEN NULL
                     ELSE CAST(sign(sp4) * sign(c4) * ((2 * abs(sp4) * 1000000 + abs(c4)) // (2 * abs(c4))) AS DECIMAL(18,0)) * 0.0001
                END AS DECIMAL(18,4)) AS daily_spread_pct
    FROM (
        SELECT *,
               CAST((close - open) * 10000 AS HUGEINT) AS ch4,
               CAST((high - low) * 10000 AS HUGEINT) AS sp4,
               CAST(open * 10000 AS HUGEINT) AS o4,
               CAST(close * 10000 AS HUGEINT) AS c4
        FROM price_bars
    )
), mkt AS (
    SELECT market_key FROM markets WHERE strpos(lower(market_code), 'nyse') > 0 ORDER BY market_key LIMIT 1
),
fact AS (
    SELECT CAST(year(s.price_date) * 10000 + month(s.price_date) * 100 + day(s.price_date) AS INTEGER) AS date_key,
           v.etf_key, m.market_key, s.open, s.high, s.low, s.close, s.volume,
           s.daily_change, s.daily_change_pct, s.daily_spread, s.daily_spread_pct,
           TIMESTAMP '2026-12-01 00:00:00' AS loaded_at
    FROM stg s
    JOIN fund_versions v ON v.symbol = s.symbol
    CROSS JOIN mkt m
    WHERE s.price_date BETWEEN DATE '2020-01-01' AND DATE '2030-12-31'
),
checks AS (
    SELECT 'stg_prices' AS model, 'symbol' AS column_name, 'not_null' AS test, (SELECT count(*) FROM stg WHERE symbol IS NULL) AS failures
    UNION ALL SELECT 'stg_prices', 'price_date', 'not_null', (SELECT count(*) FROM stg WHERE price_date IS NULL)
    UNION ALL SELECT 'stg_prices', 'open', 'not_null', (SELECT count(*) FROM stg WHERE open IS NULL)
    UNION ALL SELECT 'stg_prices', 'close', 'not_null', (SELECT count(*) FROM stg WHERE close IS NULL)
    UNION ALL SELECT 'stg_prices', 'volume', 'not_null', (SELECT count(*) FROM stg WHERE volume IS NULL)
    UNION ALL SELECT 'stg_prices', 'symbol', 'accepted_values',
        (SELECT count(DISTINCT symbol) FROM stg WHERE symbol IS NOT NULL AND symbol NOT IN (SELECT symbol FROM fund_versions))
    UNION ALL SELECT 'fact_prices', 'date_key', 'not_null', (SELECT count(*) FROM fact WHERE date_key IS NULL)
    UNION ALL SELECT 'fact_prices', 'etf_key', 'not_null', (SELECT count(*) FROM fact WHERE etf_key IS NULL)
    UNION ALL SELECT 'fact_prices', 'market_key', 'not_null', (SELECT count(*) FROM fact WHERE market_key IS NULL)
)
SELECT model, column_name, test, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM checks
