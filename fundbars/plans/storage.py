"""Warehouse folder layout and the few file-system operations the jobs need.

Layout under a warehouse root (any Hadoop-compatible URI)::

    bars/month=YYYYMM/          raw bars, partitioned by month
    cursors/v=NNNNNN/           load cursors, one full version per load
    ledger/load=NNNNNN/runs=N/  every request a load judged, with its outcome, by ranges of runs
    run_status/load=NNNNNN/     one outcome line per run and load
    quarantine/load=NNNNNN/     series records that could not become bars
    _commits/NNNNNN             marker written last by each load
    _greatest_id/NNNNNN         greatest bar id given out up to a load
    _staging/NNNNNN/            scratch tables of one load

Parquet has no transactions, so each load writes new versioned folders and
a commit marker last; readers use the latest committed version.  Bars are
the exception: the months a load touches are rewritten in place with
dynamic partition overwrite, after the merged months were first written to
the load's staging folder (a path being read is never overwritten).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundbars.functions.clock import TimestampLike
from fundbars.operators.dimensions import month_of
from fundbars.operators.ingest import bar_upsert
from fundbars.session import checkpoint_dir
from fundbars.sources.schemas import LOAD_CURSORS, PRICE_BARS

# Least width of a range of run ids.
RUNS_PER_FOLDER = 1000
BAR_COLUMNS = [f.name for f in PRICE_BARS.fields]
STORED_BARS = T.StructType([*PRICE_BARS.fields, T.StructField("month", T.IntegerType())])


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def touch(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.create(p, True).close()


def write_line(spark: SparkSession, path: str, line: str) -> None:
    """Put one line of text in place of the file at ``path``."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    out.writeBytes(line)
    out.close()


def read_line(spark: SparkSession, path: str) -> str | None:
    """The line stored at ``path``; None if there is no such file or it is empty."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    file = fs.open(p)
    line = file.readLine()
    file.close()
    return line


@dataclass(frozen=True)
class Layout:
    """Paths of one warehouse root."""

    root: str

    def path(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    @property
    def bars(self) -> str:
        return self.path("bars")

    def cursors(self, load: int) -> str:
        return self.path("cursors", f"v={load:06d}")

    def ledger(self, load: int | None = None) -> str:
        return self.path("ledger") if load is None else self.path("ledger", f"load={load:06d}")

    def run_status(self, load: int | None = None) -> str:
        return self.path("run_status") if load is None else self.path("run_status", f"load={load:06d}")

    def quarantine(self, load: int | None = None) -> str:
        return self.path("quarantine") if load is None else self.path("quarantine", f"load={load:06d}")

    def staging(self, load: int, name: str) -> str:
        return self.path("_staging", f"{load:06d}", name)

    def greatest_id(self, load: int) -> str:
        return self.path("_greatest_id", f"{load:06d}")

    def commit(self, load: int) -> str:
        return self.path("_commits", f"{load:06d}")


def by_month(df: DataFrame, *within: str) -> DataFrame:
    """Lay rows out for a write partitioned by ``month``.

    Range partitioning on ``(month, *within)`` keeps tasks balanced however
    the rows spread over months (a month holding most rows is split across
    tasks), and sorting within tasks gives each file a narrow key range, so
    Parquet statistics prune well.
    """
    return df.repartitionByRange(F.col("month"), *[F.col(c) for c in within]).sortWithinPartitions(
        "month", *within
    )


def materialize(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` to ``path`` (replacing it) and return the written table.

    The table is read back with the written schema, so an empty result
    reads back as an empty table instead of failing schema inference, and
    later stages start from stored files instead of recomputing lineage.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_range(run_id: str | Column) -> Column:
    """The range that a run falls in, as its first run in thousands; ledgers of requests keep a folder for each.

    Run ids may count runs or be times in milliseconds, so a range holds the ids with
    the same two leading digits, and a thousand at least.  That keeps the folders few
    however far apart the ids of successive runs are.
    """
    run = F.col(run_id) if isinstance(run_id, str) else run_id
    width = F.pow(F.lit(10), F.greatest(F.lit(3), F.length(F.abs(run).cast("string")) - 2)).cast("bigint")
    return F.round((run - run % width) / RUNS_PER_FOLDER).cast("bigint")


def of_same_runs(ledger: DataFrame, requests: DataFrame) -> DataFrame:
    """Rows of a ledger from the folders that can hold the runs of ``requests``; no other file is read.

    New files belong to recent runs and a few late ones, so what a load reads
    does not grow with the ledger.  Folders of narrower ranges are found too.
    """
    ranges = [r.runs for r in requests.select(run_range("run_id").alias("runs")).distinct().collect()]
    folder = run_range(F.col("runs").cast("bigint") * RUNS_PER_FOLDER)
    return ledger.where(folder.isin(*(r for r in ranges if r is not None))).drop("runs")


def committed_loads(spark: SparkSession, layout: Layout) -> list[int]:
    return sorted(int(n) for n in list_names(spark, layout.path("_commits")) if n.isdigit())


def last_load(spark: SparkSession, layout: Layout) -> int | None:
    loads = committed_loads(spark, layout)
    return loads[-1] if loads else None


def read_bars(spark: SparkSession, layout: Layout) -> DataFrame:
    """Stored bars with their ``month`` partition column."""
    return spark.read.schema(STORED_BARS).parquet(layout.bars)


def read_cursors(spark: SparkSession, layout: Layout, load: int) -> DataFrame:
    return spark.read.schema(LOAD_CURSORS).parquet(layout.cursors(load))


def initialize(spark: SparkSession, layout: Layout, bars: DataFrame, cursors: DataFrame) -> None:
    """Create the warehouse from stored bars and cursors (load 0)."""
    (
        by_month(bars.select(*BAR_COLUMNS).withColumn("month", month_of(F.col("price_date"))), "symbol", "price_date")
        .write.mode("overwrite")
        .partitionBy("month")
        .parquet(layout.bars)
    )
    cursors.select(*[f.name for f in LOAD_CURSORS.fields]).write.mode("overwrite").parquet(layout.cursors(0))
    touch(spark, layout.commit(0))


def touched_bars(spark: SparkSession, layout: Layout, batch: DataFrame) -> DataFrame:
    """Stored bars of the months that a batch of bars falls in; no other month is read.

    The months are named in the plan, since a join with them would not keep the
    scan from reading all others.  There is one for each calendar month at most.
    """
    months = [r.month for r in batch.select(month_of(F.col("price_date")).alias("month")).distinct().collect()]
    return read_bars(spark, layout).where(F.col("month").isin(*months))


def greatest_id(spark: SparkSession, layout: Layout, load: int) -> int:
    """The greatest bar id given out up to ``load``, as noted by it or the load before; read from the bars without such notes."""
    for n in (load, load - 1):
        if line := read_line(spark, layout.greatest_id(n)):
            return int(line)
    return read_bars(spark, layout).agg(F.max("id")).first()[0] or 0


def upsert_touched_months(
    spark: SparkSession, layout: Layout, load: int, batch: DataFrame, now: TimestampLike
) -> None:
    """Merge a batch into the stored bars, reading and rewriting only the months it touches.

    The touched months' stored rows are merged with the batch, written to
    staging, and then swapped in with dynamic partition overwrite.  New ids
    start above the greatest id of the whole table.
    """
    touched = touched_bars(spark, layout, batch)
    batch = batch.withColumn("month", month_of(F.col("price_date")))
    floor = spark.range(1).select(F.lit(greatest_id(spark, layout, load)).cast("bigint").alias("max_id"))
    merged = bar_upsert(touched, batch, now, id_floor=floor).withColumn("month", month_of(F.col("price_date")))
    stage = layout.staging(load, "bars")
    by_month(merged, "symbol", "price_date").write.mode("overwrite").partitionBy("month").parquet(stage)
    swap_staged_months(spark, layout, load)


def swap_staged_months(spark: SparkSession, layout: Layout, load: int) -> None:
    """Put a load's staged months in place of the stored ones.

    Swapping twice gives the same table.  A load that died here may have left
    a month half replaced; the staged copy is complete (it has its success
    marker), so the next load first calls this for the one that died.  The
    greatest id is noted before the swap, so ids of a load that died are not
    given out again.
    """
    stage = layout.staging(load, "bars")
    if not exists(spark, f"{stage}/_SUCCESS"):
        return
    # Staged files are already one month each and sorted, so the swap copies them as they are.
    staged = spark.read.schema(STORED_BARS).parquet(stage)
    top = max(greatest_id(spark, layout, load), staged.agg(F.max("id")).first()[0] or 0)
    write_line(spark, layout.greatest_id(load), str(top))
    replace_months(staged, layout.bars)


def replace_months(df: DataFrame, path: str) -> None:
    """Write the months in ``df`` in place of those of the table at ``path``; others stay as they are."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(path)


def staged_months(spark: SparkSession, layout: Layout, load: int) -> list[int]:
    """The months (yyyymm) whose bars a load merged."""
    names = [n.removeprefix("month=") for n in list_names(spark, layout.staging(load, "bars"))]
    return sorted(int(n) for n in names if n.isdigit())
