"""Dashboard queries over the reports, the cube and the stored bars.

Sorting happens only here, where a chart or table needs an order.  Cube
queries pick a grouping level by its subtotal flags instead of rescanning
the fact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundbars.functions.numeric import PCT
from fundbars.operators.reports import CUBE_COLUMNS, CUBE_DIMENSIONS, CUBE_FLAGS, described_fact

BENCHMARK_LABEL = "Benchmark"


def latest_bars(bars: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` newest stored bars (date descending, then symbol in binary order), without ids."""
    return bars.orderBy(F.col("price_date").desc(), F.col("symbol").asc()).limit(n).select(
        "symbol", "price_date", "open", "high", "low", "close", "volume", "fetched_at"
    )


def close_series(fact: DataFrame, fund_versions: DataFrame) -> DataFrame:
    """Closing price per day and current fund, oldest first (price chart)."""
    d = described_fact(fact, fund_versions, current_only=True)
    return d.select("full_date", "symbol", "close").orderBy("full_date")


def volatility_board(volatility: DataFrame) -> DataFrame:
    """Funds by 30-day volatility, most volatile first (NULL first), with their 30-day return."""
    return volatility.select("symbol", "volatility_stddev", "return_30d_pct").orderBy(
        F.col("volatility_stddev").desc_nulls_first()
    )


def correlation_board(correlation: DataFrame) -> DataFrame:
    """Funds by benchmark correlation, highest first (NULL first), with the strength label."""
    return correlation.select("symbol", "correlation_vs_spy", "correlation_label").orderBy(
        F.col("correlation_vs_spy").desc_nulls_first()
    )


def risk_vs_correlation(volatility: DataFrame, correlation: DataFrame, benchmark: str = "BMX") -> DataFrame:
    """Scatter data: risk against correlation per fund, plus the benchmark at r = 1.

    ``return_size`` mixes units on purpose: the mean daily change % for funds,
    the 30-day return as a fraction for the benchmark.
    """
    v = volatility.select("symbol", F.col("volatility_stddev").alias("risk"), "return_30d_pct")
    funds = v.join(correlation, "symbol", "inner").select(
        "symbol",
        "risk",
        F.col("correlation_vs_spy").alias("correlation"),
        F.round(F.abs(F.col("avg_daily_return")), 6).cast("decimal(18,6)").alias("return_size"),
        "correlation_label",
    )
    bench = v.filter(F.col("symbol") == benchmark).select(
        F.lit(benchmark).alias("symbol"),
        "risk",
        F.lit(1).cast(PCT).alias("correlation"),
        F.round(F.abs(F.col("return_30d_pct") / F.lit(100)), 6).cast("decimal(18,6)").alias("return_size"),
        F.lit(BENCHMARK_LABEL).alias("correlation_label"),
    )
    return funds.unionByName(bench).orderBy(F.col("correlation").desc_nulls_first())


def cube_level(cube: DataFrame, by: Sequence[str]) -> DataFrame:
    """Cube rows of the grouping level that keeps exactly the dimensions in ``by``."""
    unknown = set(by) - set(CUBE_DIMENSIONS)
    if unknown:
        raise ValueError(f"not cube dimensions: {sorted(unknown)}")
    cond = F.lit(True)
    for dim, flag in zip(CUBE_DIMENSIONS, CUBE_FLAGS):
        cond = cond & (F.col(flag) == (0 if dim in by else 1))
    return cube.filter(cond)


def cube_slice(cube: DataFrame, by: Sequence[str] = ("category", "year")) -> DataFrame:
    """Roll-up or drill-down: one grouping level of the cube, all columns unchanged."""
    return cube_level(cube, by).select(*CUBE_COLUMNS)


def best_per_day(daily: DataFrame) -> DataFrame:
    """Best fund(s) per date by change %, ties kept, NULL returns ignored."""
    known = daily.filter(F.col("daily_change_pct").isNotNull())
    top = F.rank().over(Window.partitionBy("full_date").orderBy(F.col("daily_change_pct").desc()))
    return known.withColumn("r", top).filter(F.col("r") == 1).select(
        "full_date", "symbol", "etf_name", "daily_change_pct"
    )


def best_per_quarter(cube: DataFrame) -> DataFrame:
    """Best fund(s) per quarter by the cube's mean daily change %, ties kept."""
    level = cube_level(cube, ("symbol", "year", "quarter")).filter(F.col("avg_return_pct").isNotNull())
    top = F.rank().over(Window.partitionBy("year", "quarter").orderBy(F.col("avg_return_pct").desc()))
    return level.withColumn("r", top).filter(F.col("r") == 1).select(
        "year", "quarter", "symbol", "avg_return_pct", "trading_days"
    )


def volatility_trend(cube: DataFrame) -> DataFrame:
    """Each fund's volatility quarter by quarter, from the cube."""
    level = cube_level(cube, ("symbol", "year", "quarter"))
    return level.select(
        "symbol", "year", "quarter", "trading_days", "volatility_stddev", "avg_return_pct"
    ).orderBy("symbol", "year", "quarter")


def approx_return_quantiles(staging: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of each fund's daily change %.

    ``percentile_approx`` merges mergeable sketches across partitions, so a
    fund with a huge history is never gathered into one task; each result is
    one of the fund's values, with rank error below ``n / accuracy``.
    """
    pct = F.col("daily_change_pct")
    g = staging.filter(pct.isNotNull()).groupBy("symbol").agg(
        F.count("*").alias("n"),
        F.percentile_approx(pct, [0.05, 0.5, 0.95], accuracy).alias("q"),
    )
    return g.select(
        "symbol",
        "n",
        *[F.col("q")[i].cast(PCT).alias(name) for i, name in enumerate(["p05", "p50", "p95"])],
    )
