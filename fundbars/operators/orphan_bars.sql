-- Bars that never reach the fact: outside the 2020-2030 calendar or of an unknown fund.
WITH flagged AS (
    SELECT b.symbol, b.price_date,
           NOT (b.price_date BETWEEN DATE '2020-01-01' AND DATE '2030-12-31') AS outside_calendar,
           NOT EXISTS (SELECT 1 FROM fund_versions v WHERE v.symbol = b.symbol) AS unknown_symbol
    FROM price_bars b
)
SELECT * FROM flagged WHERE outside_calendar OR unknown_symbol
