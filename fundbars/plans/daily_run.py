"""The scheduled weekday job: dimension, load, models, tests.

1. apply the latest fund snapshot to the fund dimension, written to a new
   version folder (never over the version being read);
2. load newly landed responses into bars and cursors;
3. rebuild staging, fact, reports and cube from the loaded bars and the new
   dimension, then run the column tests.

Failures are collected and reported after every step has written its
output, matching the loader's rule that a failed run keeps its good prefix.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundbars.functions.clock import DateLike, TimestampLike
from fundbars.operators.dimensions import scd2_merge
from fundbars.plans import storage
from fundbars.plans.incremental import LoadResult, incremental_load
from fundbars.plans.refresh import RefreshResult, warehouse_refresh
from fundbars.sources.schemas import FUND_VERSIONS


@dataclass
class DailyRunResult:
    dimension_version: int
    load: LoadResult
    refresh: RefreshResult

    @property
    def summary(self) -> DataFrame:
        """The refresh summary plus one line per load outcome."""
        status = self.load.run_status.groupBy("outcome").agg(F.count("*").alias("rows"))
        runs = status.select(
            F.concat(F.lit("runs."), F.col("outcome")).alias("name"),
            F.lit("load").alias("kind"),
            F.col("rows").cast("bigint").alias("rows"),
            (F.col("outcome") != "failed").alias("passed"),
        )
        return self.refresh.summary.unionByName(runs)

    def raise_for_failures(self) -> None:
        self.load.raise_for_failures()
        self.refresh.raise_for_failures()


def dimension_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/dims/fund_versions/v={version:06d}"


def daily_warehouse_run(
    spark: SparkSession,
    payloads: DataFrame,
    bars: DataFrame,
    cursors: DataFrame,
    fund_versions: DataFrame,
    snapshots: DataFrame,
    markets: DataFrame,
    root: str,
    as_of: DateLike = None,
    now: TimestampLike = None,
    benchmark: str = "BMX",
) -> DailyRunResult:
    """Run the whole weekday job against the warehouse at ``root``."""
    # A version without its success marker was left by a run that died; it is written anew.
    names = [n for n in storage.list_names(spark, f"{root.rstrip('/')}/dims/fund_versions") if n.startswith("v=")]
    versions = [int(n.split("=")[1]) for n in names]
    dims = [v for v in versions if storage.exists(spark, f"{dimension_path(root, v)}/_SUCCESS")]
    version = (max(dims) + 1) if dims else 1
    current = spark.read.schema(FUND_VERSIONS).parquet(dimension_path(root, version - 1)) if dims else fund_versions
    scd2_merge(current, snapshots).write.mode("overwrite").parquet(dimension_path(root, version))
    dim = spark.read.schema(FUND_VERSIONS).parquet(dimension_path(root, version))

    load = incremental_load(spark, payloads, f"{root.rstrip('/')}/raw", now, bars, cursors)
    refresh = warehouse_refresh(spark, load.bars, dim, markets, root, as_of, now, benchmark)
    return DailyRunResult(version, load, refresh)
