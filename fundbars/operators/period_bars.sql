-- Bars of every fund by week, month, quarter and year.
WITH rows AS (
    SELECT b.*, p.period, CAST(date_trunc(p.period, price_date) AS DATE) AS period_start
    FROM price_bars b CROSS JOIN (VALUES ('week'), ('month'), ('quarter'), ('year')) p(period)
), g AS (
    SELECT symbol, period, period_start, arg_min(open, (price_date, id)) AS open, max(high) AS high, min(low) AS low,
           arg_max(close, (price_date, id)) AS close, CAST(sum(volume) AS DECIMAL(38,0)) AS volume, CAST(count(*) AS BIGINT) AS sessions
    FROM rows GROUP BY symbol, period, period_start
), w AS (
    SELECT *, CAST(close * 10000 AS HUGEINT) AS c, CAST(lag(close) OVER (PARTITION BY symbol, period ORDER BY period_start) * 10000 AS HUGEINT) AS p FROM g
)
SELECT symbol, period, period_start, open, high, low, close, volume, sessions,
       CAST(CASE WHEN p <> 0 THEN CAST(sign(c - p) * ((2 * abs(c - p) * 1000000 + p) // (2 * p)) AS DECIMAL(18,0)) * 0.0001 END AS DECIMAL(18,4)) AS change_pct
FROM w
