-- Bars whose current-version name or category differs from the version valid on their date.
SELECT b.symbol, b.price_date,
       t.etf_key AS etf_key_then, n.etf_key AS etf_key_now,
       t.category AS category_then, n.category AS category_now,
       t.etf_name AS name_then, n.etf_name AS name_now
FROM price_bars b
JOIN fund_versions t
  ON t.symbol = b.symbol AND t.valid_from <= b.price_date AND (t.valid_to IS NULL OR b.price_date < t.valid_to)
JOIN fund_versions n
  ON n.symbol = b.symbol AND n.is_current IS TRUE
WHERE t.category <> n.category OR t.etf_name <> n.etf_name
