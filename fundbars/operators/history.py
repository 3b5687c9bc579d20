"""What the source reported for each session over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundbars.operators.ingest import BAR_KEY, BAR_VALUES, REQUEST_KEY, complete_records, landed_records, records_of


def bar_version_history(payloads: DataFrame) -> DataFrame:
    """Every set of values that good responses reported for a session, one row per version.

    A version is a longest stretch of consecutive responses, by run and
    request, with the same values, so a return to earlier values is a new one.

    Overlapping responses repeat a session some hundred times, nearly always
    unchanged.  They are gathered by value before the shuffle, as a set of
    requests, in which copies of a file count once.  Only for a session with
    several values are the requests laid out again, to find where one
    value's stretch ends.
    """
    records = complete_records(records_of(landed_records(payloads)))
    request = F.struct(*REQUEST_KEY)
    values = records.groupBy(*BAR_KEY, *BAR_VALUES).agg(F.collect_set(request).alias("seen"))

    session = Window.partitionBy(*BAR_KEY)
    values = values.withColumn("n_values", F.count("*").over(session))
    whole = F.array(F.struct(F.array_min("seen").alias("first"), F.array_max("seen").alias("last"), F.size("seen").alias("responses")))
    each = F.transform("seen", lambda r: F.struct(r.alias("first"), r.alias("last"), F.lit(1).alias("responses")))
    pieces = values.select(*BAR_KEY, *BAR_VALUES, F.explode(F.when(F.col("n_values") == 1, whole).otherwise(each)).alias("piece"))

    order = session.orderBy("piece.first", *BAR_VALUES)
    before = F.lag(F.struct(*BAR_VALUES)).over(order)
    starts = F.coalesce((before != F.struct(*BAR_VALUES)).cast("int"), F.lit(1))
    pieces = pieces.withColumn("starts", starts)
    pieces = pieces.withColumn("version_no", F.sum("starts").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    versions = pieces.groupBy(*BAR_KEY, "version_no", *BAR_VALUES).agg(
        F.min("piece.first").alias("first"), F.max("piece.last").alias("last"), F.sum("piece.responses").alias("responses")
    )
    latest = F.max("version_no").over(session)
    return versions.select(
        *BAR_KEY,
        F.col("version_no").cast("int").alias("version_no"),
        *BAR_VALUES,
        F.col("first.run_id").alias("first_run_id"),
        F.col("last.run_id").alias("last_run_id"),
        "responses",
        (F.col("version_no") == latest).alias("is_latest"),
    )
