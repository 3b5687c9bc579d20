-- Funds by 30-day volatility, most volatile first.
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
vr AS (
WITH agg AS (
    SELECT symbol, etf_name, category,
           CAST(count(*) AS BIGINT) AS trading_days,
           arg_max(close, date_key) AS latest_close,
           arg_min(close, date_key) AS first_close,
           min(close) AS period_low, max(close) AS period_high,
           stddev_samp(CAST(daily_change_pct AS DOUBLE)) AS sd,
           CASE WHEN count(CAST(daily_spread_pct * 10000 AS HUGEINT)) = 0 THEN NULL ELSE CAST(sign(sum(CAST(daily_spread_pct * 10000 AS HUGEINT))) * ((2 * abs(sum(CAST(daily_spread_pct * 10000 AS HUGEINT))) + count(CAST(daily_spread_pct * 10000 AS HUGEINT))) // (2 * count(CAST(daily_spread_pct * 10000 AS HUGEINT)))) AS DECIMAL(18,0)) * 0.0001 END AS avg_spread_pct,
           CASE WHEN count(volume) = 0 THEN NULL ELSE CAST(sign(sum(volume)) * ((2 * abs(sum(CAST(volume AS HUGEINT))) + count(volume)) // (2 * count(volume))) AS DECIMAL(20,0)) END AS avg_daily_volume
    FROM d
    WHERE full_date >= DATE '2026-11-30' - INTERVAL 30 DAY
    GROUP BY symbol, etf_name, category
), v AS (
    SELECT *, CAST(latest_close * 10000 AS HUGEINT) AS l4, CAST(first_close * 10000 AS HUGEINT) AS f4 FROM agg
)
SELECT symbol, etf_name, category, trading_days, latest_close, period_low, period_high,
       CAST(CASE WHEN f4 = 0 THEN NULL
                 ELSE CAST(sign(l4 - f4) * sign(f4) * ((2 * abs(l4 - f4) * 1000000 + abs(f4)) // (2 * abs(f4))) AS DECIMAL(18,0)) * 0.0001
            END AS DECIMAL(18,4)) AS return_30d_pct,
       CAST(round(CAST(sd AS DECIMAL(28,9)), 4) AS DECIMAL(18,4)) AS volatility_stddev,
       CAST(avg_spread_pct AS DECIMAL(18,4)) AS avg_spread_pct,
       avg_daily_volume,
       CAST(rank() OVER (ORDER BY CAST(sd AS DECIMAL(28,9)) ASC NULLS LAST) AS INTEGER) AS stability_rank
FROM v
)
SELECT symbol, volatility_stddev, return_30d_pct FROM vr ORDER BY volatility_stddev DESC NULLS FIRST
