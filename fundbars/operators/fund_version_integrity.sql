-- Per fund: version counts, flags, overlapping pairs of non-empty half-open intervals, backwards intervals.
WITH v AS (
    SELECT *, valid_to IS NULL OR valid_from < valid_to AS nonempty FROM fund_versions
), ov AS (
    SELECT a.symbol, count(*) AS overlaps
    FROM v a JOIN v b ON a.symbol = b.symbol AND a.etf_key < b.etf_key
    WHERE a.nonempty AND b.nonempty
      AND greatest(a.valid_from, b.valid_from) < least(coalesce(a.valid_to, DATE '9999-12-31'), coalesce(b.valid_to, DATE '9999-12-31'))
    GROUP BY a.symbol
), c AS (
    SELECT symbol,
           CAST(count(*) AS BIGINT) AS versions,
           CAST(count(*) FILTER (WHERE is_current IS TRUE) AS BIGINT) AS current_versions,
           CAST(count(*) FILTER (WHERE is_current IS NULL) AS BIGINT) AS null_flags,
           CAST(count(*) FILTER (WHERE valid_to IS NULL) AS BIGINT) AS open_versions,
           CAST(count(*) FILTER (WHERE valid_to < valid_from) AS BIGINT) AS backwards
    FROM v GROUP BY symbol
)
SELECT c.symbol, versions, current_versions, null_flags, open_versions,
       CAST(coalesce(ov.overlaps, 0) AS BIGINT) AS overlaps, backwards,
       current_versions = 1 AND open_versions = 1 AND coalesce(ov.overlaps, 0) = 0 AND null_flags = 0 AND backwards = 0 AS ok
FROM c LEFT JOIN ov ON ov.symbol = c.symbol
