-- Best current fund(s) per date by change %, ties kept, NULL returns ignored.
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
daily AS (SELECT full_date, symbol, etf_name, daily_change_pct, max(daily_change_pct) OVER (PARTITION BY full_date) AS top FROM d WHERE daily_change_pct IS NOT NULL)
SELECT full_date, symbol, etf_name, daily_change_pct FROM daily WHERE daily_change_pct = top
