"""The model build: stored bars and dimensions -> fact, reports and cube, then tests.

The fact is written once, partitioned by month, and read back for every
report, so the staging and join work is not repeated per report and the
reports' lookbacks prune months.  Column tests run after publishing and roll
nothing back; a failing test is reported to the caller afterwards.

:func:`warehouse_refresh` replaces every mart in full.
:func:`refresh_changed_months` follows a load that changed few months, while
the dimensions stayed the same.  The daily ranking and the sums behind the cube
are stored by month too, so only the months whose facts changed are computed
and written; volatility and correlation read the months of their lookback.
The facts themselves are swapped in last.  Until then they differ from the
bars, so a job that died is simply run again.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundbars.functions.clock import DateLike, TimestampLike, date_lit
from fundbars.operators.dimensions import market_pick, month_of
from fundbars.operators.models import FACT_COLUMNS, fact_build, fact_changes, staging_measures
from fundbars.operators.quality import dq_column_tests
from fundbars.operators.reports import (
    benchmark_correlation,
    cube_of_sums,
    daily_performance,
    monthly_sums,
    volatility_ranking,
)
from fundbars.plans import storage

MART_NAMES = ("fact_prices", "daily_performance", "volatility_ranking", "benchmark_correlation", "olap_cube")
# Sums per month and fund version behind the cube, and the date of the stored reports:
# an empty one while a full refresh is under way.
SUMS = "monthly_sums"
REPORT_DATE = "_report_date"
RESULT_COLUMNS = ["name", "kind", "rows", "passed"]


class DataTestsFailed(RuntimeError):
    """Raised after a refresh when a column test failed (the marts stay published)."""


@dataclass
class RefreshResult:
    summary: DataFrame
    failed_tests: int

    def raise_for_failures(self) -> None:
        if self.failed_tests:
            raise DataTestsFailed(f"{self.failed_tests} data test(s) failed")


@dataclass
class MonthsResult:
    """``months``: one row per month of the fact, with its rows and how many were added or changed."""

    months: DataFrame
    rewritten: list[int]
    failed_tests: int

    def raise_for_failures(self) -> None:
        if self.failed_tests:
            raise DataTestsFailed(f"{self.failed_tests} data test(s) failed")


def mart_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/marts/{name}"


def _fact_schema() -> T.StructType:
    return T.StructType(
        [
            T.StructField("date_key", T.IntegerType()),
            T.StructField("etf_key", T.LongType()),
            T.StructField("market_key", T.LongType()),
            T.StructField("open", T.DecimalType(12, 4)),
            T.StructField("high", T.DecimalType(12, 4)),
            T.StructField("low", T.DecimalType(12, 4)),
            T.StructField("close", T.DecimalType(12, 4)),
            T.StructField("volume", T.LongType()),
            T.StructField("daily_change", T.DecimalType(13, 4)),
            T.StructField("daily_change_pct", T.DecimalType(18, 4)),
            T.StructField("daily_spread", T.DecimalType(13, 4)),
            T.StructField("daily_spread_pct", T.DecimalType(18, 4)),
            T.StructField("loaded_at", T.TimestampNTZType()),
            T.StructField("month", T.IntegerType()),
        ]
    )


def read_fact(spark: SparkSession, root: str) -> DataFrame:
    """The written fact with its ``month`` partition column."""
    return spark.read.schema(_fact_schema()).parquet(mart_path(root, "fact_prices"))


def warehouse_refresh(
    spark: SparkSession,
    bars: DataFrame,
    fund_versions: DataFrame,
    markets: DataFrame,
    root: str,
    as_of: DateLike = None,
    now: TimestampLike = None,
    benchmark: str = "BMX",
    market_like: str = "nyse",
) -> RefreshResult:
    """Write the fact, three reports and the cube under ``root``, then run the column tests."""
    storage.write_line(spark, mart_path(root, REPORT_DATE), "")
    stg = staging_measures(bars)
    fact = fact_build(stg, fund_versions, market_pick(markets, market_like), now, with_month=True)
    (
        storage.by_month(fact.select(*FACT_COLUMNS, "month"), "etf_key", "date_key")
        .write.mode("overwrite")
        .partitionBy("month")
        .parquet(mart_path(root, "fact_prices"))
    )
    written = read_fact(spark, root)
    published = {"fact_prices": written}
    for name, df in _by_month(written, fund_versions).items():
        published[name] = storage.materialize(df, mart_path(root, name), partition_by="month")
    published["olap_cube"] = storage.materialize(cube_of_sums(published[SUMS], fund_versions), mart_path(root, "olap_cube"))
    published |= _write_lookbacks(written, fund_versions, root, as_of, benchmark)

    counts = [
        published[n].agg(F.count("*").alias("rows")).select(
            F.lit(n).alias("name"), F.lit("table").alias("kind"), "rows", F.lit(None).cast("boolean").alias("passed")
        )
        for n in MART_NAMES
    ]
    tests = _write_tests(stg, written, fund_versions, root)
    named = tests.select(
        F.concat_ws(".", "model", "column_name", "test").alias("name"),
        F.lit("test").alias("kind"),
        F.col("failures").alias("rows"),
        "passed",
    )
    summary = reduce(DataFrame.unionByName, [*counts, named]).select(*RESULT_COLUMNS)
    return RefreshResult(summary, tests.filter(~F.col("passed")).count())


def _by_month(fact: DataFrame, fund_versions: DataFrame) -> dict[str, DataFrame]:
    """The marts that depend on the facts of one month only, laid out by month."""
    daily = daily_performance(fact, fund_versions).withColumn("month", month_of(F.col("full_date")))
    return {
        "daily_performance": storage.by_month(daily, "full_date", "daily_rank"),
        SUMS: storage.by_month(monthly_sums(fact), "etf_key"),
    }


def _write_lookbacks(fact: DataFrame, fund_versions: DataFrame, root: str, as_of: DateLike, benchmark: str) -> dict[str, DataFrame]:
    """Write the reports on the days before ``as_of``, then note that date."""
    day = _report_day(fact.sparkSession, as_of)
    marts = {
        "volatility_ranking": volatility_ranking(fact, fund_versions, day),
        "benchmark_correlation": benchmark_correlation(fact, fund_versions, day, benchmark=benchmark),
    }
    written = {name: storage.materialize(df, mart_path(root, name)) for name, df in marts.items()}
    storage.write_line(fact.sparkSession, mart_path(root, REPORT_DATE), day)
    return written


def _report_day(spark: SparkSession, as_of: DateLike) -> str:
    return str(spark.range(1).select(date_lit(as_of)).first()[0])


def _write_tests(stg: DataFrame, fact: DataFrame, fund_versions: DataFrame, root: str) -> DataFrame:
    return storage.materialize(dq_column_tests(stg, fact, fund_versions.select("symbol")), mart_path(root, "column_tests"))


def refresh_changed_months(
    spark: SparkSession,
    bars: DataFrame,
    fund_versions: DataFrame,
    markets: DataFrame,
    root: str,
    as_of: DateLike = None,
    now: TimestampLike = None,
    benchmark: str = "BMX",
    market_like: str = "nyse",
    months: Sequence[int] | None = None,
) -> MonthsResult:
    """Bring the marts under ``root`` up to date with ``bars``, rewriting only months whose facts changed.

    ``months`` (yyyymm) names all months whose bars may have changed since the
    last refresh, as a load reports them; only their bars and facts are read for
    the comparison.  Without it all months are compared.  Facts, reports and
    cube then equal those of :func:`warehouse_refresh`, but unchanged facts keep
    their ``loaded_at``.  The dimensions must be those of the last refresh.
    """
    reported = storage.read_line(spark, mart_path(root, REPORT_DATE))
    if not reported:
        raise ValueError(f"no complete refresh under {root}; run warehouse_refresh first")
    stored, stg = read_fact(spark, root), staging_measures(bars)
    there = F.lit(True) if months is None else month_of(F.col("price_date")).isin(*months)
    if months is not None and "month" in bars.columns:
        bars = bars.where(F.col("month").isin(*months))
    new = fact_build(staging_measures(bars.where(there)), fund_versions, market_pick(markets, market_like), now, with_month=True)
    new = storage.by_month(new.select(*FACT_COLUMNS, "month"), "etf_key", "date_key")
    new = storage.materialize(new, mart_path(root, "_staging/fact_prices"), partition_by="month")
    old = stored if months is None else stored.where(F.col("month").isin(*months))
    # One row per month of the calendar, so the driver can name the months to rewrite.
    changes = storage.materialize(fact_changes(old, new), mart_path(root, "_staging/changes"))
    found = changes.where("added + changed + gone > 0").orderBy("month").collect()
    if emptied := [r.month for r in found if not r.fact_rows]:
        raise ValueError(f"months {emptied} lost all their facts; run warehouse_refresh")

    touched = [r.month for r in found]
    if touched:
        fresh = new.where(F.col("month").isin(*touched))
        after = stored.where(~F.col("month").isin(*touched)).unionByName(fresh)
        for name, df in _by_month(fresh, fund_versions).items():
            storage.replace_months(df, mart_path(root, name))
        sums = spark.read.schema(monthly_sums(fresh).schema).parquet(mart_path(root, SUMS))
        storage.materialize(cube_of_sums(sums, fund_versions), mart_path(root, "olap_cube"))
        _write_lookbacks(after, fund_versions, root, as_of, benchmark)
        storage.replace_months(fresh, mart_path(root, "fact_prices"))
    elif reported != _report_day(spark, as_of):
        _write_lookbacks(stored, fund_versions, root, as_of, benchmark)

    written = read_fact(spark, root)
    tests = _write_tests(stg, written, fund_versions, root)
    counts = written.groupBy("month").agg(F.count("*").alias("fact_rows"))
    result = counts.join(F.broadcast(changes.drop("fact_rows")), "month", "left").select(
        F.make_date(F.floor(F.col("month") / 100).cast("int"), F.col("month") % 100, F.lit(1)).alias("month"),
        "fact_rows",
        *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("added", "changed")),
    )
    return MonthsResult(result, touched, tests.filter(~F.col("passed")).count())
