"""Nearest neighbours of a set of queries, by inner product, over shifted space-filling curves.

1. Directions are projected at random to a few dimensions, shifted at random and
   put in Hilbert order, once for each curve.  Every order is cut into windows of
   equally many vectors, and a query is ranked against its own window and the two next
   to it.  What one curve separates, another often keeps together.
2. What the windows of all curves found is merged.

Of 51,000 vectors in 64 dimensions without clear clusters, eight curves with windows of
4096 find 98 % of the 20 nearest; of 200,000 such vectors 79 %, and 96 % with twice the
curves.  Vectors with clusters need less.  For a result that misses none, ``complete``
compares each query with the windows of one curve over the whole table, but for those
whose centre and radius show that they hold nothing nearer than what was found.

Defined results: vectors that are null or zero, or hold a null or non-finite
component, take no part; candidates are as long as the query; ties go to the smaller
id; with too few candidates a query gets them all; of a query id with several
vectors the smallest is searched, and none of its rows is a candidate.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundbars.functions.ordering import with_positions
from fundbars.llm.vectors import as_matrix, by_length, usable_vectors
from fundbars.session import checkpoint_dir

CURVES = 8
CURVE_DIMENSIONS = 8
CURVE_BITS = 6
#: Vectors in a window.
WINDOW = 4096

_FOUND = "query_id bigint, vec_id bigint, score double"


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place of each cell (a row of unsigned coordinates) on the Hilbert curve (Skilling, 2004)."""
    x = cells.T.astype(np.int64)
    for bit in (1 << b for b in range(bits - 1, 0, -1)):
        for axis in x:
            upper = (axis & bit) != 0
            swap = np.where(upper, 0, (x[0] ^ axis) & (bit - 1))
            x[0] ^= np.where(upper, bit - 1, swap)
            axis ^= swap
    x = np.bitwise_xor.accumulate(x, axis=0)
    turn = np.zeros(x.shape[1], np.int64)
    for bit in (1 << b for b in range(bits - 1, 0, -1)):
        turn ^= np.where(x[-1] & bit, bit - 1, 0)
    x ^= turn
    keys = np.zeros(x.shape[1], np.int64)
    for b in range(bits - 1, -1, -1):
        for axis in x:
            keys = (keys << 1) | ((axis >> b) & 1)
    return keys


def curve_keys(vectors: np.ndarray, curve: int) -> np.ndarray:
    """Keys of the vectors' directions on one of the shifted curves."""
    random = np.random.default_rng(curve)
    plane, _ = np.linalg.qr(random.normal(size=(vectors.shape[1], min(CURVE_DIMENSIONS, vectors.shape[1]))))
    low = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)) @ plane
    # Projections of unit vectors have about this spread; the ends take what lies beyond.
    unit = 6 / np.sqrt(vectors.shape[1]) / (1 << CURVE_BITS)
    cells = np.floor(low / unit + (1 << CURVE_BITS - 1) + random.uniform(0, 8, low.shape[1]) - 4)
    return hilbert_keys(np.clip(cells, 0, (1 << CURVE_BITS) - 1).astype(np.int64), CURVE_BITS)


def best(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int, bars: np.ndarray | None = None) -> pa.RecordBatch:
    """The ``k`` best of these vectors for each query, without the query itself or any below its bar."""
    scores = queries @ vectors.T
    scores[query_ids[:, None] == ids[None, :]] = -np.inf
    # A matrix product may round equal pairs differently, so what comes near counts too, and is computed again alike.
    slack = 1e-12 * np.linalg.norm(queries, axis=1) * np.linalg.norm(vectors, axis=1).max()
    least = np.full(len(queries), np.finfo(np.float64).min) if bars is None else bars - slack
    if len(ids) > k:
        least = np.maximum(least, np.partition(scores, -k, axis=1)[:, -k] - slack)
    i, j = np.nonzero(scores >= np.maximum(least, np.finfo(np.float64).min)[:, None])
    step = max(1, 4_000_000 // vectors.shape[1])
    exact = [(queries[i[s : s + step]] * vectors[j[s : s + step]]).sum(axis=1) for s in range(0, len(i), step)]
    score = np.concatenate(exact) if exact else np.empty(0)
    order = np.lexsort((ids[j], -score, i))
    i, j, score = i[order], j[order], score[order]
    rank = np.arange(len(i)) - np.searchsorted(i, i)
    top = rank < k
    return pa.RecordBatch.from_arrays([pa.array(query_ids[i[top]]), pa.array(ids[j[top]]), pa.array(score[top])], ["query_id", "vec_id", "score"])


def _placed(rows: DataFrame, n: int, curves: int, window: int) -> DataFrame:
    """row_id, is_query and window of each of ``n`` rows on every curve; between curves a number stays free."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                vectors = as_matrix(batch.column(2))
                for curve in range(curves):
                    yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(np.full(len(batch), curve, np.int32)), pa.array(curve_keys(vectors, curve))], ["row_id", "is_query", "curve", "place"])

    found = rows.select("row_id", "is_query", "embedding").mapInArrow(keys, "row_id bigint, is_query boolean, curve int, place bigint")
    placed = with_positions(found, ["curve", "place", "row_id"])
    return placed.select("row_id", "is_query", F.expr(f"curve * {-(-n // window) + 1} + (position - curve * {n}L) div {window}").alias("window"))


def _gathered(rows: DataFrame) -> DataFrame:
    """One row per window, with its columns as lists."""
    columns = [c for c in rows.columns if c != "window"]
    held = rows.groupBy("window").agg(F.collect_list(F.struct(*columns)).alias("rows"))
    return held.select("window", *(F.col(f"rows.{c}").alias(c) for c in columns))


def _compared(asking: DataFrame, windows: DataFrame, k: int) -> DataFrame:
    """The best of each window for every query that asks it: query_id, vec_id, score."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                query_ids, bars, ids = (batch.column(i)[row].values.to_numpy() for i in (0, 1, 3))
                queries, vectors = (as_matrix(batch.column(i)[row].values) for i in (2, 4))
                centre = vectors.mean(axis=0)
                radius = np.linalg.norm(vectors - centre, axis=1).max()
                reach = queries @ centre + np.linalg.norm(queries, axis=1) * radius * (1 + 1e-9)
                near = np.flatnonzero(reach >= bars)
                for part in (near[s : s + 512] for s in range(0, len(near), 512)):
                    yield best(queries[part], query_ids[part], vectors, ids, k, bars[part])

    return asking.join(windows, "window").select("query_id", "bar", "query", "vec_id", "embedding").mapInArrow(compare, _FOUND)


def nearest_neighbours(
    vectors: DataFrame, is_query: Column, k: int = 20, vec_id: str = "vec_id", embedding: str = "embedding", curves: int = CURVES, window: int = WINDOW, complete: bool = False
) -> DataFrame:
    """The ``k`` nearest vectors of every query: query_id, rank (from 1), vec_id, score.

    ``is_query`` is a condition on ``vec_id``.  More ``curves`` and larger windows
    find more of the nearest; ``complete`` finds them all, with work that can grow with
    the square of the table.
    """
    checkpoint_dir(vectors.sparkSession)
    usable = usable_vectors(vectors, vec_id, embedding)
    queries = usable.where(is_query).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    rows = usable.withColumn("is_query", F.lit(False)).unionByName(queries.withColumn("is_query", F.lit(True)))
    rows = rows.select(F.monotonically_increasing_id().alias("row_id"), "vec_id", "is_query", "embedding").checkpoint()
    return reduce(DataFrame.union, [_nearest(part, n, k, curves, window, complete) for part, n in by_length(rows)])


def _nearest(rows: DataFrame, n: int, k: int, curves: int, window: int, complete: bool) -> DataFrame:
    """The result for queries and candidates of one length."""
    placed = _placed(rows, n, curves, window)
    windows = _gathered(placed.where("not is_query").join(rows.where("not is_query").select("row_id", "vec_id", "embedding"), "row_id").drop("row_id", "is_query"))
    queries = rows.where("is_query").select("row_id", F.col("vec_id").alias("query_id"), F.lit(float("-inf")).alias("bar"), F.col("embedding").alias("query"))
    around = F.explode(F.array(*(F.col("window") + step for step in (-1, 0, 1))))
    asking = placed.where("is_query").select("row_id", around.alias("window")).join(queries, "row_id").drop("row_id")
    if complete:
        windows = windows.checkpoint()
    near = _ranked(_compared(_gathered(asking), windows, k), k)
    if not complete:
        return near
    near = near.checkpoint()
    bars = near.where(F.col("rank") == k).select("query_id", F.col("score").alias("bar"))
    # The windows of the first curve hold every vector.
    first = -(-n // window)
    parts = max(1, -(-queries.count() // window))
    dealt = queries.drop("row_id", "bar").join(bars, "query_id", "left").select(
        F.pmod(F.xxhash64("query_id"), F.lit(parts)).alias("window"), "query_id", F.coalesce("bar", F.lit(float("-inf"))).alias("bar"), "query"
    )
    asking = _gathered(dealt).withColumn("window", F.explode(F.sequence(F.lit(0), F.lit(max(first - 1, 0)))))
    return _ranked(near.select("query_id", "vec_id", "score").union(_compared(asking, windows, k)), k)


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
