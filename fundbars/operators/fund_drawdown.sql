-- Each fund's deepest fall from an earlier closing high; falls are compared as whole-number quotients.
WITH days AS (
    SELECT symbol, price_date, CAST(min(close) * 10000 AS HUGEINT) AS low, CAST(max(close) * 10000 AS HUGEINT) AS high
    FROM price_bars WHERE close > 0 GROUP BY symbol, price_date
), p AS (
    SELECT *, max(high) OVER (PARTITION BY symbol ORDER BY price_date) AS peak FROM days
), t AS (
    SELECT * FROM p WHERE low < peak
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY low * 1000000000000000000000000 // peak, price_date) = 1
)
SELECT s.symbol,
       CAST(coalesce(CAST(-((2 * (t.peak - t.low) * 1000000 + t.peak) // (2 * t.peak)) AS DECIMAL(18,0)) * 0.0001, 0) AS DECIMAL(18,4)) AS max_drawdown_pct,
       (SELECT max(d.price_date) FROM days d WHERE d.symbol = t.symbol AND d.price_date < t.price_date AND d.high = t.peak) AS peak_date,
       t.price_date AS trough_date,
       (SELECT min(d.price_date) FROM days d WHERE d.symbol = t.symbol AND d.price_date > t.price_date AND d.high >= t.peak) AS recovered_date
FROM (SELECT DISTINCT symbol FROM days) s LEFT JOIN t ON t.symbol = s.symbol
