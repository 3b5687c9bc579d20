-- Per fund, stored bars with zero opens or volumes and inconsistent highs and lows.
SELECT symbol,
       CAST(count(*) AS BIGINT) AS bars,
       CAST(count(*) FILTER (WHERE open = 0) AS BIGINT) AS zero_open,
       CAST(count(*) FILTER (WHERE volume = 0) AS BIGINT) AS zero_volume,
       CAST(count(*) FILTER (WHERE high < greatest(open, close)) AS BIGINT) AS high_below_body,
       CAST(count(*) FILTER (WHERE low > least(open, close)) AS BIGINT) AS low_above_body,
       CAST(count(*) FILTER (WHERE high < low) AS BIGINT) AS high_below_low
FROM price_bars
GROUP BY symbol
