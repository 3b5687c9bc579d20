"""Totals over a whole corpus for the keys that chunks of it ask about.

A chunk is some documents that one task handles together.  It sends each of its
distinct keys once, with the value it adds, to the bucket that the key belongs to.
A bucket sums up and answers every chunk with the totals of its own keys, in the
order in which they came.  So frequent keys cost one entry a chunk, no table of all
keys is ever gathered, and the answers need no keys.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundbars.llm.arrays import expand, expand_small, squeeze, squeeze_small


def chunk_totals(chunks: DataFrame, keys: Callable[[dict], tuple[np.ndarray, np.ndarray]], buckets: int, name: str, above: int | None = None) -> DataFrame:
    """``chunk`` and ``name`` for every row of ``chunks``, with ``found``.

    ``keys`` maps a row, a dict with at least ``chunk``, to its distinct unsigned 64-bit
    keys in ascending order and a whole number for each.  :func:`read_totals` turns the
    column ``name`` into the sums of these numbers over all chunks, in the order of the
    keys.  The sum of ``found`` over all rows is the number of distinct keys below 2**63
    with a total above zero.  With ``above``, the answer is only 1 for totals beyond it, else 0.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                row = batch.slice(k, 1).to_pylist()[0]
                asked, values = keys(row)
                # The upper half of a key, scaled down, is its bucket: so each bucket's keys lie together.
                bucket = ((asked >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
                ends = np.searchsorted(bucket, np.arange(buckets + 1))
                there = np.flatnonzero(np.diff(ends))
                parts = [slice(ends[b], ends[b + 1]) for b in there]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(there, pa.int32()), pa.array(np.full(len(there), row["chunk"])), pa.array([squeeze(asked[p].view(np.int64)) for p in parts], pa.binary()), pa.array([squeeze_small(values[p]) for p in parts], pa.binary())],
                    ["bucket", "chunk", "keys", "added"],
                )

    def answer(table: pa.Table) -> pa.Table:
        asked = [expand(x) for x in table.column("keys").to_pylist()]
        values = np.concatenate([expand_small(x) for x in table.column("added").to_pylist()])
        distinct, place = np.unique(np.concatenate(asked), return_inverse=True)
        # Sums of whole numbers in double precision are exact below 2**53.
        totals = np.bincount(place, values, minlength=len(distinct)).astype(np.int64)
        cuts = np.cumsum([len(x) for x in asked])[:-1]
        found = np.zeros(len(asked), np.int64)
        found[0] = np.count_nonzero((totals > 0) & (distinct >= 0))
        if above is not None:
            totals = (totals > above).astype(np.int64)
        told = [squeeze_small(x) for x in np.split(totals[place], cuts)]
        return pa.table({"chunk": table.column("chunk"), "bucket": table.column("bucket"), "told": pa.array(told, pa.binary()), "found": found})

    sent = chunks.mapInArrow(send, "bucket int, chunk bigint, keys binary, added binary")
    told = sent.groupBy("bucket").applyInArrow(answer, "chunk bigint, bucket int, told binary, found bigint")
    gathered = told.groupBy("chunk").agg(F.sort_array(F.collect_list(F.struct("bucket", "told"))).alias("told"), F.sum("found").alias("found"))
    return gathered.select("chunk", F.col("told.told").alias(name), "found")


def read_totals(totals: list[bytes] | None) -> np.ndarray:
    """The totals of a chunk's keys, in their order; none for a chunk that asked about nothing."""
    return np.concatenate([np.empty(0, np.int64), *map(expand_small, totals or ())])
