"""The incremental load as a restartable stream.

Landed payload files are read as a stream with an explicit schema.  Each
micro-batch runs the incremental load (:func:`fundbars.plans.incremental.incremental_load`)
in arrival order ``(landed_at, run_id, request_seq)`` against the bars,
cursors and request ledger committed by earlier micro-batches:

* the request ledger drops copies of a file that arrive in a later
  micro-batch, and makes a replayed micro-batch a no-op;
* a run's failures in earlier micro-batches still skip its later requests;
* bars are written before cursors, and failed runs go to the run-status
  table instead of stopping the stream.

So the final bars do not depend on where micro-batches split the landing,
and a stop followed by a restart from the stream checkpoint continues where
it left off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fundbars.functions.clock import TimestampLike
from fundbars.operators.replay import ARRIVAL_ORDER
from fundbars.plans.incremental import incremental_load
from fundbars.sources.schemas import QUOTE_PAYLOADS


def landed_payload_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed payload files (Parquet) as a stream, with the declared schema."""
    reader = spark.readStream.schema(QUOTE_PAYLOADS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def start_bar_stream(
    spark: SparkSession,
    landing: str,
    root: str,
    checkpoint: str,
    initial_bars: DataFrame,
    initial_cursors: DataFrame,
    now: TimestampLike = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the streaming load from ``landing`` into the warehouse at ``root``."""

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        incremental_load(
            batch.sparkSession, batch, root, now, initial_bars, initial_cursors, order=ARRIVAL_ORDER
        )

    writer = (
        landed_payload_stream(spark, landing, max_files_per_trigger)
        .writeStream.foreachBatch(apply_batch)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
