-- Every stored bar with change, change %, spread and spread %.
-- Percentages: exact quotient on ten-thousandths, rounded half away from zero.
WITH b AS (
    SELECT *,
           CAST((close - open) * 10000 AS HUGEINT) AS ch4,
           CAST((high - low) * 10000 AS HUGEINT) AS sp4,
           CAST(open * 10000 AS HUGEINT) AS o4,
           CAST(close * 10000 AS HUGEINT) AS c4
    FROM price_bars
)
SELECT symbol, price_date, open, high, low, close, volume,
       CAST(close - open AS DECIMAL(13,4)) AS daily_change,
       CAST(CASE WHEN o4 = 0 THEN NULL
                 ELSE CAST(sign(ch4) * sign(o4) * ((2 * abs(ch4) * 1000000 + abs(o4)) // (2 * abs(o4))) AS DECIMAL(18,0)) * 0.0001
            END AS DECIMAL(18,4)) AS daily_change_pct,
       CAST(high - low AS DECIMAL(13,4)) AS daily_spread,
       CAST(CASE WHEN c4 = 0 THEN NULL
                 ELSE CAST(sign(sp4) * sign(c4) * ((2 * abs(sp4) * 1000000 + abs(c4)) // (2 * abs(c4))) AS DECIMAL(18,0)) * 0.0001
            END AS DECIMAL(18,4)) AS daily_spread_pct,
       fetched_at
FROM b
