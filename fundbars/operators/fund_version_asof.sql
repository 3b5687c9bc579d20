-- For every bar, the version(s) holding its date; NULL key when none does.
SELECT b.symbol, b.price_date, v.etf_key
FROM price_bars b
LEFT JOIN fund_versions v
  ON v.symbol = b.symbol
 AND v.valid_from <= b.price_date
 AND (v.valid_to IS NULL OR b.price_date < v.valid_to)
