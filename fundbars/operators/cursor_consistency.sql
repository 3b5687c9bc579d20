-- Each fund's load cursor against its stored bars.
WITH stored AS (
    SELECT symbol, max(price_date) AS max_price_date, count(*) AS bars FROM price_bars GROUP BY symbol
)
SELECT coalesce(c.symbol, s.symbol) AS symbol,
       c.last_loaded_date,
       s.max_price_date,
       CAST(coalesce(s.bars, 0) AS BIGINT) AS bars,
       CASE WHEN c.symbol IS NULL THEN 'no_cursor'
            WHEN s.symbol IS NULL THEN 'no_bars'
            WHEN s.max_price_date < c.last_loaded_date THEN 'behind'
            WHEN s.max_price_date > c.last_loaded_date THEN 'ahead'
            ELSE 'aligned' END AS state
FROM load_cursors c
FULL OUTER JOIN stored s ON s.symbol = c.symbol
