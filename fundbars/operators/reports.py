"""Reports over the price fact: daily ranking, volatility, correlation, cube.

All reports read the fact plus the fund dimension.  The *current* variants
keep fact rows whose version is flagged current (restating history under
today's attributes); the point-in-time variants describe each bar with the
version valid on its date.

Scale notes: the daily rank is a window per date (rows per date are bounded
by the number of funds); the volatility and correlation reports aggregate per
fund with partial aggregation before the shuffle; the global stability rank
sees one row per fund; the benchmark side of the correlation pairs holds one
row per session in the lookback and is broadcast after a size check.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundbars.functions.clock import DateLike, date_lit
from fundbars.functions.joins import small_side
from fundbars.functions.numeric import (
    CORRELATION_BANDS,
    PCT,
    correlation_label,
    exact_long_mean,
    exact_mean,
    guarded_pearson,
    mean_of_sums,
    pct_of,
    round_stat,
    sample_stddev,
    stddev_of_sums,
)
from fundbars.operators.dimensions import date_key, date_of_key, is_current, month_of

Bands = Sequence[tuple[float | None, str]]

# Label of a rolled-up cube dimension ("all").
ALL_LABEL = "(wszystkie)"
CUBE_DIMENSIONS = ["symbol", "category", "year", "quarter"]
CUBE_FLAGS = ["is_symbol_subtotal", "is_category_subtotal", "is_year_subtotal", "is_quarter_subtotal"]
CUBE_COLUMNS = [
    *CUBE_DIMENSIONS,
    *CUBE_FLAGS,
    "trading_days",
    "avg_close",
    "min_close",
    "max_close",
    "total_volume",
    "avg_return_pct",
    "volatility_stddev",
]
VOLATILITY_COLUMNS = [
    "symbol",
    "etf_name",
    "category",
    "trading_days",
    "latest_close",
    "period_low",
    "period_high",
    "return_30d_pct",
    "volatility_stddev",
    "avg_spread_pct",
    "avg_daily_volume",
    "stability_rank",
]
DAILY_COLUMNS = [
    "full_date",
    "year",
    "month_name",
    "day_name",
    "symbol",
    "etf_name",
    "category",
    "open",
    "high",
    "low",
    "close",
    "volume",
    "daily_change",
    "daily_change_pct",
    "daily_spread_pct",
    "daily_rank",
]


def since(fact: DataFrame, start: Column) -> DataFrame:
    """Fact rows dated on or after ``start``.

    When the fact carries its ``month`` partition column the bound is also
    applied to it, so a lookback reads only the partitions it needs.
    """
    cond = F.col("date_key") >= date_key(start)
    if "month" in fact.columns:
        cond = cond & (F.col("month") >= month_of(start))
    return fact.filter(cond)


def described_fact(fact: DataFrame, fund_versions: DataFrame, current_only: bool = True) -> DataFrame:
    """Fact rows with their version's symbol, name and category and the calendar date.

    ``current_only`` keeps rows whose version is flagged current (NULL is not
    current); otherwise every row keeps its own version's attributes.
    """
    v = fund_versions
    if current_only:
        v = v.filter(is_current())
    v = v.select("etf_key", "symbol", "etf_name", "category")
    return fact.join(small_side(v), "etf_key", "inner").withColumn("full_date", date_of_key(F.col("date_key")))


def _rank_daily(d: DataFrame) -> DataFrame:
    by_day = Window.partitionBy("date_key").orderBy(F.col("daily_change_pct").desc_nulls_first())
    fd = F.col("full_date")
    return d.select(
        "full_date",
        F.year(fd).cast("int").alias("year"),
        F.rpad(F.date_format(fd, "MMMM"), 9, " ").alias("month_name"),
        F.rpad(F.date_format(fd, "EEEE"), 9, " ").alias("day_name"),
        "symbol",
        "etf_name",
        "category",
        "open",
        "high",
        "low",
        "close",
        "volume",
        "daily_change",
        "daily_change_pct",
        "daily_spread_pct",
        F.rank().over(by_day).cast("int").alias("daily_rank"),
    )


def daily_performance(fact: DataFrame, fund_versions: DataFrame) -> DataFrame:
    """Current funds per day, ranked by change % (best first, NULL before every number)."""
    return _rank_daily(described_fact(fact, fund_versions, current_only=True))


def daily_performance_pit(fact_pit: DataFrame, fund_versions: DataFrame) -> DataFrame:
    """The daily ranking over the point-in-time fact, with the attributes valid on each date."""
    return _rank_daily(described_fact(fact_pit, fund_versions, current_only=False))


def _volatility_aggregates(d: DataFrame, keys: list[str]) -> DataFrame:
    g = d.groupBy(*keys).agg(
        F.count("*").alias("trading_days"),
        F.max_by("close", "date_key").alias("latest_close"),
        F.min_by("close", "date_key").alias("first_close"),
        F.min("close").alias("period_low"),
        F.max("close").alias("period_high"),
        sample_stddev("daily_change_pct").alias("sd"),
        exact_mean("daily_spread_pct").cast(PCT).alias("avg_spread_pct"),
        exact_long_mean("volume").cast("decimal(20,0)").alias("avg_daily_volume"),
    )
    return g.select(
        *keys,
        "trading_days",
        "latest_close",
        "period_low",
        "period_high",
        pct_of(F.col("latest_close") - F.col("first_close"), F.col("first_close")).alias("return_30d_pct"),
        round_stat(F.col("sd")).alias("volatility_stddev"),
        "avg_spread_pct",
        "avg_daily_volume",
        # Stability ranks on the unrounded deviation, equal to nine decimals.
        F.col("sd").cast("decimal(28,9)").alias("sd9"),
    )


def volatility_ranking(fact: DataFrame, fund_versions: DataFrame, as_of: DateLike = None, days: int = 30) -> DataFrame:
    """Per current fund over the last ``days`` calendar days (no upper bound): range, return,
    volatility, spread, volume and a stability rank (lowest deviation first, NULL last)."""
    start = F.date_sub(date_lit(as_of), days)
    d = described_fact(since(fact, start), fund_versions, current_only=True)
    g = _volatility_aggregates(d, ["symbol", "etf_name", "category"])
    # One row per fund: the unpartitioned rank window sees only the fund count.
    rank = F.rank().over(Window.orderBy(F.col("sd9").asc_nulls_last())).cast("int")
    return g.withColumn("stability_rank", rank).select(*VOLATILITY_COLUMNS)


def volatility_ranking_history(fact: DataFrame, fund_versions: DataFrame, days: int = 30) -> DataFrame:
    """The volatility ranking as of every month end, over rows dated ``[M - days, M]``.

    A row dated d counts for the month ends in ``[d, d + days]`` (at most two
    when ``days`` < 28), so the history is one expansion and one aggregation,
    not a job per month.  Month ends run to the month of the latest fact date.
    """
    d = described_fact(fact, fund_versions, current_only=True)
    bounds = fact.agg(F.last_day(date_of_key(F.max("date_key"))).alias("last_as_of"))
    fd = F.col("full_date")
    first_end = F.last_day(fd)
    n_ends = days // 28 + 2
    ends = F.array(*[F.last_day(F.add_months(first_end, i)) for i in range(n_ends)])
    d = d.crossJoin(F.broadcast(bounds)).withColumn(
        "as_of",
        F.explode(
            F.filter(ends, lambda m: (m <= F.date_add(fd, days)) & (m <= F.col("last_as_of")))
        ),
    )
    g = _volatility_aggregates(d, ["as_of", "symbol", "etf_name", "category"])
    rank = F.rank().over(Window.partitionBy("as_of").orderBy(F.col("sd9").asc_nulls_last())).cast("int")
    return g.withColumn("stability_rank", rank).select("as_of", *VOLATILITY_COLUMNS)


def _benchmark_pairs(d: DataFrame, benchmark: str) -> DataFrame:
    """Each non-benchmark row paired with every benchmark row of the same date."""
    bench = d.filter(F.col("symbol") == benchmark).select("date_key", F.col("daily_change_pct").alias("y"))
    other = d.filter(F.col("symbol") != benchmark).select(
        "symbol", "date_key", F.col("daily_change_pct").alias("x")
    )
    return other.join(small_side(bench), "date_key", "inner")


def benchmark_correlation(
    fact: DataFrame,
    fund_versions: DataFrame,
    as_of: DateLike = None,
    days: int = 90,
    benchmark: str = "BMX",
    bands: Bands = CORRELATION_BANDS,
) -> DataFrame:
    """Per current non-benchmark fund over the last ``days`` days: pairs with the benchmark,
    Pearson r of daily change %, mean and deviation of the fund's change %, label of its band."""
    start = F.date_sub(date_lit(as_of), days)
    d = described_fact(since(fact, start), fund_versions, current_only=True)
    pairs = _benchmark_pairs(d, benchmark)
    g = pairs.groupBy("symbol").agg(
        F.count("*").alias("observations"),
        exact_mean("x").cast(PCT).alias("avg_daily_return"),
        sample_stddev("x").alias("sd"),
        guarded_pearson(F.col("x"), F.col("y")).alias("r"),
    )
    return g.select(
        "symbol",
        "observations",
        round_stat(F.col("r")).alias("correlation_vs_spy"),
        "avg_daily_return",
        round_stat(F.col("sd")).alias("return_stddev"),
        correlation_label(F.col("r"), bands).alias("correlation_label"),
    )


def quarterly_benchmark_correlation(
    fact: DataFrame, fund_versions: DataFrame, benchmark: str = "BMX", bands: Bands = CORRELATION_BANDS
) -> DataFrame:
    """Pearson r of each fund's daily change % with the benchmark's, per calendar quarter."""
    d = described_fact(fact, fund_versions, current_only=True)
    pairs = _benchmark_pairs(d, benchmark).withColumn("full_date", date_of_key(F.col("date_key")))
    g = pairs.groupBy(
        F.year("full_date").cast("int").alias("year"),
        F.quarter("full_date").cast("int").alias("quarter"),
        "symbol",
    ).agg(F.count("*").alias("observations"), guarded_pearson(F.col("x"), F.col("y")).alias("r"))
    return g.select(
        "year",
        "quarter",
        "symbol",
        "observations",
        round_stat(F.col("r")).alias("correlation"),
        correlation_label(F.col("r"), bands).alias("correlation_label"),
    )


def monthly_sums(fact: DataFrame) -> DataFrame:
    """One row per month and fund version with counts, extremes and decimal sums of its facts.

    They merge exactly, so what covers whole months can be computed from these
    rows, and a changed month replaces only its own.
    """
    change = F.col("daily_change_pct")
    return fact.groupBy(F.floor(F.col("date_key") / 100).cast("int").alias("month"), "etf_key").agg(
        F.count("*").alias("trading_days"),
        F.count("close").alias("closes"),
        F.sum("close").alias("close_sum"),
        F.min("close").alias("min_close"),
        F.max("close").alias("max_close"),
        F.sum(F.col("volume").cast("decimal(20,0)")).alias("volume_sum"),
        F.count(change).alias("changes"),
        F.sum(change).alias("change_sum"),
        F.sum(change * change).alias("change_squares"),
    )


def cube_of_sums(sums: DataFrame, fund_versions: DataFrame, current_only: bool = True, all_label: str = ALL_LABEL) -> DataFrame:
    """All 16 groupings of symbol, category, year and quarter, from :func:`monthly_sums`.

    The sixteenfold expansion sees one row per fund version and month, not the
    facts.  One padding row with NULL dimensions and sums is added so that the
    grand-total cell exists even for empty input; cells holding only the
    padding row are dropped afterwards.
    """
    v = fund_versions.where(is_current()) if current_only else fund_versions
    rows = sums.join(small_side(v.select("etf_key", "symbol", "category")), "etf_key").select(
        "*",
        F.floor(F.col("month") / 100).cast("string").alias("year"),
        F.ceil(F.col("month") % 100 / 3).cast("string").alias("quarter"),
    )
    pad = sums.sparkSession.range(1).select(*[F.lit(None).cast("string").alias(c) for c in CUBE_DIMENSIONS])
    cells = rows.unionByName(pad, allowMissingColumns=True).cube(*CUBE_DIMENSIONS).agg(
        *[F.grouping(c).cast("int").alias(f) for c, f in zip(CUBE_DIMENSIONS, CUBE_FLAGS)],
        F.coalesce(F.sum("trading_days"), F.lit(0)).alias("trading_days"),
        F.min("min_close").alias("min_close"),
        F.max("max_close").alias("max_close"),
        *[F.sum(c).alias(c) for c in ("closes", "close_sum", "volume_sum", "changes", "change_sum", "change_squares")],
    )
    grand = F.lit(True)
    for f in CUBE_FLAGS:
        grand = grand & (F.col(f) == 1)
    cells = cells.filter((F.col("trading_days") > 0) | grand)
    changes = F.col("changes"), F.col("change_sum"), F.col("change_squares")
    return cells.select(
        *[F.when(F.col(f) == 1, F.lit(all_label)).otherwise(F.col(c)).alias(c) for c, f in zip(CUBE_DIMENSIONS, CUBE_FLAGS)],
        *CUBE_FLAGS,
        "trading_days",
        mean_of_sums(F.col("close_sum"), F.col("closes")).cast("decimal(16,4)").alias("avg_close"),
        "min_close",
        "max_close",
        F.col("volume_sum").cast("decimal(38,0)").alias("total_volume"),
        mean_of_sums(F.col("change_sum"), F.col("changes")).cast(PCT).alias("avg_return_pct"),
        round_stat(stddev_of_sums(*changes)).alias("volatility_stddev"),
    )


def olap_cube(fact: DataFrame, fund_versions: DataFrame, all_label: str = ALL_LABEL) -> DataFrame:
    """The 16-level cube over current-fund facts; ``all_label`` names rolled-up dimensions."""
    return cube_of_sums(monthly_sums(fact), fund_versions, all_label=all_label)


def olap_cube_pit(fact_pit: DataFrame, fund_versions: DataFrame, all_label: str = ALL_LABEL) -> DataFrame:
    """The 16-level cube over the point-in-time fact (attributes valid at the time)."""
    return cube_of_sums(monthly_sums(fact_pit), fund_versions, current_only=False, all_label=all_label)
