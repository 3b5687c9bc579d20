-- The 20 newest stored bars, date descending then symbol, without ids.
SELECT symbol, price_date, open, high, low, close, volume, fetched_at
FROM price_bars
ORDER BY price_date DESC, symbol ASC
LIMIT 20
