"""Join helpers that broadcast only sides whose size was checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows below which a dimension-like side is broadcast.  Dimensions here hold
# one row per fund version, per calendar day or per market, so they stay far
# below this; a side above it falls back to a shuffled join.
BROADCAST_MAX_ROWS = 2_000_000


def small_side(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Return ``df`` with a broadcast hint when it has at most ``max_rows`` rows.

    The row count is checked with a bounded scan (``limit(max_rows + 1)``),
    so an unexpectedly large side is joined by shuffle instead of being
    shipped to every executor.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
