"""Consecutive numbers over a whole table, without one task seeing all rows.

``row_number`` over an unpartitioned window sorts the table in a single task.
Here the rows are range-partitioned by the order, numbered within their
partition, and moved on by the sizes of the partitions before them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundbars.session import checkpoint_dir


def with_positions(df: DataFrame, order: Sequence[str | Column], name: str = "position") -> DataFrame:
    """Add ``name``: each row's place in ``order``, from 0 and without gaps.

    Rows that tie in every part of ``order`` are numbered one way or the other.
    The range bounds are sampled anew whenever the plan runs, so the numbered
    rows are checkpointed.
    """
    checkpoint_dir(df.sparkSession)
    part = F.spark_partition_id()
    # The generated id holds the partition's number above 33 bits that count its rows.
    within = F.monotonically_increasing_id() - F.shiftleft(part.cast("bigint"), 33)
    spread = df.repartitionByRange(*order).sortWithinPartitions(*order)
    numbered = spread.withColumn("_part", part).withColumn("_within", within).checkpoint()
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition.
    sizes = numbered.groupBy("_part").agg(F.count("*").alias("_rows"))
    offsets = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    placed = numbered.join(F.broadcast(offsets), "_part").withColumn(name, F.col("_offset") + F.col("_within"))
    return placed.drop("_part", "_within", "_offset")
