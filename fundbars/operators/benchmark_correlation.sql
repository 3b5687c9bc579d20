-- Per current fund over the 90 days to 2026-11-30: correlation of daily change % with BMX.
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
pairs AS (
    SELECT o.symbol, o.daily_change_pct AS x, b.daily_change_pct AS y
    FROM d o JOIN d b ON b.date_key = o.date_key AND b.symbol = 'BMX'
    WHERE o.symbol <> 'BMX'
      AND o.full_date >= DATE '2026-11-30' - INTERVAL 90 DAY
      AND b.full_date >= DATE '2026-11-30' - INTERVAL 90 DAY
), agg AS (
    SELECT symbol, CAST(count(*) AS BIGINT) AS observations,
           CASE WHEN min(x) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) < max(x) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL)
              AND min(y) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) < max(y) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL)
         THEN regr_sxy(CAST(y AS DOUBLE), CAST(x AS DOUBLE)) / sqrt(regr_sxx(CAST(y AS DOUBLE), CAST(x AS DOUBLE)) * regr_syy(CAST(y AS DOUBLE), CAST(x AS DOUBLE))) END AS r,
           CASE WHEN count(CAST(x * 10000 AS HUGEINT)) = 0 THEN NULL ELSE CAST(sign(sum(CAST(x * 10000 AS HUGEINT))) * ((2 * abs(sum(CAST(x * 10000 AS HUGEINT))) + count(CAST(x * 10000 AS HUGEINT))) // (2 * count(CAST(x * 10000 AS HUGEINT)))) AS DECIMAL(18,0)) * 0.0001 END AS avg_daily_return,
           stddev_samp(CAST(x AS DOUBLE)) AS sd
    FROM pairs GROUP BY symbol
)
SELECT symbol, observations, CAST(round(CAST(r AS DECIMAL(28,9)), 4) AS DECIMAL(18,4)) AS correlation_vs_spy,
       CAST(avg_daily_return AS DECIMAL(18,4)) AS avg_daily_return,
       CAST(round(CAST(sd AS DECIMAL(28,9)), 4) AS DECIMAL(18,4)) AS return_stddev,
       CASE WHEN r > 0.9 THEN 'Bardzo wysoka' WHEN r > 0.7 THEN 'Wysoka' WHEN r > 0.5 THEN 'Umiarkowana'
            WHEN r > 0 THEN 'Niska' ELSE 'Ujemna' END AS correlation_label
FROM agg
