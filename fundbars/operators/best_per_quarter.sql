-- Best fund(s) per quarter by the cube's mean daily change %.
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
d AS (
    SELECT f.*, v.symbol, v.etf_name, v.category,
           make_date(CAST(f.date_key // 10000 AS BIGINT), CAST(f.date_key // 100 % 100 AS BIGINT), CAST(f.date_key % 100 AS BIGINT)) AS full_date
    FROM fact f JOIN fund_versions v ON v.etf_key = f.etf_key AND v.is_current IS TRUE
),
cube AS (
WITH c AS (
    SELECT symbol, category, CAST(year(full_date) AS VARCHAR) AS year, CAST(quarter(full_date) AS VARCHAR) AS quarter,
           close, volume, daily_change_pct
    FROM d
), g AS (
    SELECT symbol, category, year, quarter,
           CAST(grouping(symbol) AS INTEGER) AS is_symbol_subtotal,
           CAST(grouping(category) AS INTEGER) AS is_category_subtotal,
           CAST(grouping(year) AS INTEGER) AS is_year_subtotal,
           CAST(grouping(quarter) AS INTEGER) AS is_quarter_subtotal,
           CAST(count(*) AS BIGINT) AS trading_days,
           CAST(CASE WHEN count(CAST(close * 10000 AS HUGEINT)) = 0 THEN NULL ELSE CAST(sign(sum(CAST(close * 10000 AS HUGEINT))) * ((2 * abs(sum(CAST(close * 10000 AS HUGEINT))) + count(CAST(close * 10000 AS HUGEINT))) // (2 * count(CAST(close * 10000 AS HUGEINT)))) AS DECIMAL(18,0)) * 0.0001 END AS DECIMAL(16,4)) AS avg_close,
           min(close) AS min_close, max(close) AS max_close,
           CAST(sum(volume) AS DECIMAL(38,0)) AS total_volume,
           CAST(CASE WHEN count(CAST(daily_change_pct * 10000 AS HUGEINT)) = 0 THEN NULL ELSE CAST(sign(sum(CAST(daily_change_pct * 10000 AS HUGEINT))) * ((2 * abs(sum(CAST(daily_change_pct * 10000 AS HUGEINT))) + count(CAST(daily_change_pct * 10000 AS HUGEINT))) // (2 * count(CAST(daily_change_pct * 10000 AS HUGEINT)))) AS DECIMAL(18,0)) * 0.0001 END AS DECIMAL(18,4)) AS avg_return_pct,
           CAST(round(CAST(stddev_samp(CAST(daily_change_pct AS DOUBLE)) AS DECIMAL(28,9)), 4) AS DECIMAL(18,4)) AS volatility_stddev
    FROM c
    GROUP BY CUBE (symbol, category, year, quarter)
)
SELECT CASE WHEN is_symbol_subtotal = 1 THEN '(wszystkie)' ELSE symbol END AS symbol,
       CASE WHEN is_category_subtotal = 1 THEN '(wszystkie)' ELSE category END AS category,
       CASE WHEN is_year_subtotal = 1 THEN '(wszystkie)' ELSE year END AS year,
       CASE WHEN is_quarter_subtotal = 1 THEN '(wszystkie)' ELSE quarter END AS quarter,
       is_symbol_subtotal, is_category_subtotal, is_year_subtotal, is_quarter_subtotal,
       trading_days, avg_close, min_close, max_close, total_volume, avg_return_pct, volatility_stddev
FROM g
),
lvl AS (SELECT *, max(avg_return_pct) OVER (PARTITION BY year, quarter) AS top FROM cube WHERE is_symbol_subtotal = 0 AND is_category_subtotal = 1 AND is_year_subtotal = 0 AND is_quarter_subtotal = 0 AND avg_return_pct IS NOT NULL)
SELECT year, quarter, symbol, avg_return_pct, trading_days FROM lvl WHERE avg_return_pct = top
