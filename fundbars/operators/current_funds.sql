-- Fund versions flagged current; a NULL flag is not current.
SELECT etf_key, symbol, etf_name, category, index_tracked, currency, valid_from, valid_to, is_current
FROM fund_versions
WHERE is_current IS TRUE
