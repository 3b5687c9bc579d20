"""Near-duplicate vectors by int8 tile products with exact error bounds.

All vectors are compared with all others by cosine.  Equal vectors count as one,
with a weight.  The rest is cut into blocks, and a task compares two blocks: it
multiplies the vectors rounded to 8 bits and adds, for each pair, the most that
rounding can have changed.  With x = x' + e for a unit vector x, its rounded
form x' and the rounding error e,

    |x.y - x'.y'|  =  |e.y + x'.f|  <=  |e| + |x'| |f|

so a pair below the threshold by more than this can't reach it, one above by more
than this must, and only pairs in between are computed again in full precision.

A tile reports each vector's number of links and one link to the smallest vector
of its component in the tile, never all pairs, so thousands of near copies cost
thousands of rows.

Defined results: vectors that are null or zero, or hold a null or non-finite
component, link with nothing; vectors link only with others of their length;
repeated rows link with each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundbars.functions.components import connected_components
from fundbars.llm.vectors import as_blocks, as_matrix, by_length, usable_vectors
from fundbars.session import checkpoint_dir

#: Vectors in a block, on average, and those of them that are multiplied at once.
BLOCK_VECTORS = 4096
_STRIP = 256
#: Room for the rounding of the bounds themselves.
_SLACK = 1e-9


class Quantised:
    """Unit vectors ``x``, their 8-bit forms ``q`` times ``scale``, and the bounds' parts."""

    def __init__(self, vectors: np.ndarray):
        self.x = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        self.x /= np.linalg.norm(self.x, axis=1, keepdims=True)
        self.scale = np.abs(self.x).max(axis=1) / 127
        steps = np.rint(self.x / self.scale[:, None]).astype(np.int8)
        rounded = steps * self.scale[:, None]
        self.error = np.linalg.norm(self.x - rounded, axis=1)
        self.length = np.linalg.norm(rounded, axis=1)
        # Sums of 8-bit products are exact in single precision up to 1,040 components.
        self.q = steps.astype(np.float32 if vectors.shape[1] <= 1040 else np.float64)


def linked_pairs(one: Quantised, other: Quantised, threshold: float) -> np.ndarray:
    """Which vectors of ``one`` and ``other`` have at least this cosine, as a Boolean matrix."""
    linked = np.zeros((len(one.q), len(other.q)), bool)
    most, widest = other.error.max(), other.scale.max()
    for low in range(0, len(one.q), _STRIP):
        strip = slice(low, low + _STRIP)
        product = one.q[strip] @ other.q.T
        # A first bound for whole rows leaves few pairs for the bound of each pair.
        least = (threshold - _SLACK - one.error[strip] - one.length[strip] * most) / (one.scale[strip] * widest)
        i, j = np.nonzero(product >= np.where(least > 0, np.floor(least), -np.inf)[:, None])
        about = product[i, j] * one.scale[i + low] * other.scale[j]
        i += low
        wide = one.error[i] + one.length[i] * other.error[j] + _SLACK
        sure = about - wide >= threshold
        linked[i[sure], j[sure]] = True
        open_pairs = np.flatnonzero(~sure & (about + wide >= threshold))
        step = max(1, 4_000_000 // one.x.shape[1])
        for part in (open_pairs[k : k + step] for k in range(0, len(open_pairs), step)):
            cosine = (one.x[i[part]] * other.x[j[part]]).sum(axis=1)
            linked[i[part], j[part]] = cosine >= threshold
    return linked


def smallest_reachable(linked: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest name that each row and column reaches over links within the tile."""
    last = np.iinfo(np.int64).max
    while True:
        near = np.array([columns[line].min(initial=last) for line in linked])
        lower = np.minimum(rows, near)
        near = np.array([lower[line].min(initial=last) for line in linked.T])
        upper = np.minimum(columns, near)
        if (lower == rows).all() and (upper == columns).all():
            return rows, columns
        rows, columns = lower, upper


def link_vectors(vectors: DataFrame, threshold: float = 0.9, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """One row per vector: vec_id, n_links, component_id and kept.

    ``n_links`` counts the other vectors with a cosine of at least ``threshold``;
    ``component_id`` is the smallest id that links lead to, the own one included.
    """
    checkpoint_dir(vectors.sparkSession)
    usable = usable_vectors(vectors, vec_id, embedding)
    classes = usable.groupBy("embedding").agg(F.count("*").alias("weight"), F.min("vec_id").alias("least_id"))
    classes = classes.select(F.monotonically_increasing_id().alias("node"), "*").checkpoint()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                (nodes, weights, one), (others, other_weights, other) = ((batch.column(i)[k].values.to_numpy(), batch.column(i + 1)[k].values.to_numpy(), Quantised(as_matrix(batch.column(i + 2)[k].values))) for i in (2, 5))
                linked = linked_pairs(one, other, threshold)
                same = batch.column(0)[k] == batch.column(1)[k]
                if same:
                    np.fill_diagonal(linked, False)
                rows, columns = np.flatnonzero(linked.any(axis=1)), np.flatnonzero(linked.any(axis=0))
                within = linked[np.ix_(rows, columns)]
                least, other_least = smallest_reachable(within, nodes[rows], others[columns])
                yield _links(nodes[rows], within @ other_weights[columns], least)
                if not same:
                    yield _links(others[columns], weights[rows] @ within, other_least)

    tiles = reduce(DataFrame.union, [_tiles(part, max(1, -(-n // BLOCK_VECTORS))) for part, n in by_length(classes)])
    found = tiles.mapInArrow(compare, "node bigint, links bigint, least bigint").checkpoint()

    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(found.select("node", "least"))
    placed = classes.join(links, "node", "left").join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = placed.groupBy("component").agg(F.min("least_id").alias("component_id"))
    of_class = placed.join(least, "component").select("embedding", "component_id", (F.col("weight") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    rows = vectors.select(F.col(vec_id).cast("bigint").alias("vec_id"), F.col(embedding).alias("embedding")).join(of_class, "embedding", "left")
    component = F.coalesce("component_id", "vec_id")
    return rows.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))


def _tiles(classes: DataFrame, count: int) -> DataFrame:
    """All pairs of ``count`` blocks of classes, a row for each.

    Each block meets itself and the half of the others that follow it in a ring: every two meet once.
    """
    blocks = as_blocks(classes.select("node", "weight", "embedding"), count, "node")
    ahead = F.explode(F.sequence(F.lit(0), F.when(F.col("block") * 2 < count, count // 2).otherwise((count - 1) // 2))).alias("ahead")
    one = blocks.select("*", ahead).select("block", F.pmod(F.col("block") + F.col("ahead"), F.lit(count)).alias("other"), "node", "weight", "embedding")
    other = blocks.select(F.col("block").alias("other"), F.col("node").alias("node_2"), F.col("weight").alias("weight_2"), F.col("embedding").alias("embedding_2"))
    return one.join(other, "other").select("block", "other", "node", "weight", "embedding", "node_2", "weight_2", "embedding_2")


def _links(nodes: np.ndarray, links: np.ndarray, least: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in (nodes, links, least)], ["node", "links", "least"])
