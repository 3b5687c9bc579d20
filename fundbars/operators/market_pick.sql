-- The market stamped on every fact row: lowest key whose code contains 'nyse' in any case.
SELECT market_key, market_code
FROM markets
WHERE strpos(lower(market_code), 'nyse') > 0
ORDER BY market_key
LIMIT 1
