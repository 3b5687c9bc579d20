"""fundbars: a Spark-native warehouse for daily fund price bars.

The library loads landed quote API responses incrementally (per-fund load
cursors, idempotent upserts), keeps a star schema with a calendar, a market
dimension and a versioned (type-2) fund dimension, and derives daily
rankings, volatility, benchmark correlation, a 16-level cube, dashboard
queries and data-quality checks.

Every operator is a plain ``DataFrame -> DataFrame`` function built from
Spark's DataFrame API; only the jobs in :mod:`fundbars.plans` and
:mod:`fundbars.streaming` write data.
"""

__version__ = "0.1.0"
