"""Running counts of landed responses per landing day and outcome, as a stream.

Copies of a landed file carry the same ``(run_id, request_seq)``.  Every
micro-batch drops the requests that earlier ones have counted, however long ago,
adds the rest to a stored ledger of counted requests, and adds their totals to a
new version of the result table.  The ledger is laid out by ranges of runs, so only
the part with the new files' runs is read.  Both are written under the micro-batch's number
and read only up to the one before, so a replayed micro-batch rewrites the same
version and a restart neither loses nor doubles a count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fundbars.functions import payload as P
from fundbars.plans import storage
from fundbars.streaming.bar_stream import landed_payload_stream

KEY = ["landed_date", "status"]
REQUEST_KEY = ["run_id", "request_seq"]
LEDGER_SCHEMA = "run_id bigint, request_seq int, batch bigint, runs bigint"
COUNTS_SCHEMA = "landed_date date, status string, payloads bigint"


def labelled_requests(stream: DataFrame) -> DataFrame:
    """Landing day (UTC wall clock) and outcome of every landed response."""
    status = P.response_status(F.col("http_status"), F.col("body")).alias("status")
    return stream.select(*REQUEST_KEY, F.to_date("landed_at").alias("landed_date"), status)


def _version_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/v={batch_id:09d}"


def latest_counts(spark: SparkSession, root: str) -> DataFrame:
    """The newest complete version of the counts table."""
    versions = sorted(n for n in storage.list_names(spark, root) if n.startswith("v="))
    done = [v for v in versions if storage.exists(spark, f"{root.rstrip('/')}/{v}/_SUCCESS")]
    if not done:
        return spark.createDataFrame([], COUNTS_SCHEMA)
    return spark.read.schema(COUNTS_SCHEMA).parquet(f"{root.rstrip('/')}/{done[-1]}")


def start_status_stream(
    spark: SparkSession,
    landing: str,
    root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the counting stream; results are versioned under ``root``."""

    ledger = f"{root.rstrip('/')}/_counted"

    def merge(batch: DataFrame, batch_id: int) -> None:
        # Keys and labels are small; kept, they spare the later steps reading and parsing the bodies again.
        landed = batch.persist()
        try:
            add_new(landed, batch_id)
        finally:
            landed.unpersist()

    def add_new(landed: DataFrame, batch_id: int) -> None:
        s = landed.sparkSession
        new = landed.dropDuplicates(REQUEST_KEY)
        if storage.exists(s, ledger):
            counted = s.read.schema(LEDGER_SCHEMA).parquet(ledger).where(F.col("batch") < batch_id)
            new = new.join(storage.of_same_runs(counted, landed).select(*REQUEST_KEY), REQUEST_KEY, "left_anti")
        path = f"{ledger}/batch={batch_id}"
        by_runs = new.withColumn("runs", storage.run_range("run_id")).repartitionByRange("run_id")
        by_runs.write.mode("overwrite").partitionBy("runs").parquet(path)
        totals = s.read.schema(new.schema).parquet(path).groupBy(*KEY).agg(F.count("*").alias("payloads"))
        done = [int(n[2:]) for n in storage.list_names(s, root) if n.startswith("v=") and int(n[2:]) < batch_id]
        done = [v for v in done if storage.exists(s, f"{_version_path(root, v)}/_SUCCESS")]
        if done:
            totals = totals.unionByName(s.read.schema(COUNTS_SCHEMA).parquet(_version_path(root, max(done))))
            totals = totals.groupBy(*KEY).agg(F.sum("payloads").alias("payloads"))
        totals.coalesce(1).write.mode("overwrite").parquet(_version_path(root, batch_id))

    stream = labelled_requests(landed_payload_stream(spark, landing, max_files_per_trigger))
    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
