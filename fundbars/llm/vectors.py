"""Shared steps of the operators on embedding vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(vectors: DataFrame, vec_id: str, embedding: str) -> DataFrame:
    """vec_id and embedding of the rows whose vectors can be compared.

    Left out are null and zero vectors, and those with a null or non-finite component.
    """
    rows = vectors.select(F.col(vec_id).cast("bigint").alias("vec_id"), F.col(embedding).alias("embedding"))
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col("embedding").isNotNull() & whole & F.exists("embedding", lambda x: x != 0))


def by_length(rows: DataFrame) -> list[tuple[DataFrame, int]]:
    """The rows with vectors of each length, and their number; only these can be compared.

    An empty table is one part without rows.
    """
    length = F.size("embedding")
    found = rows.groupBy(length.alias("length")).agg(F.count("*").alias("n")).orderBy("length").collect()
    return [(rows.where(length == r.length), r.n) for r in found] or [(rows, 0)]


def as_matrix(column: pa.Array) -> np.ndarray:
    """The vectors of an Arrow list column as rows, in double precision."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def as_blocks(rows: DataFrame, blocks: int, order: str) -> DataFrame:
    """One row per block, with its number and the columns of its rows as lists.

    Rows are dealt by a hash of ``order``, so blocks are about equally large.
    """
    columns = [F.collect_list(F.struct(*rows.columns)).alias("rows")]
    dealt = rows.withColumn("block", F.pmod(F.xxhash64(order), F.lit(blocks)).cast("int")).groupBy("block").agg(*columns)
    return dealt.select("block", *(F.col(f"rows.{c}").alias(c) for c in rows.columns))
