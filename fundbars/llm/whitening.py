"""Whitening of embedding vectors: uncorrelated components of unit variance.

Vectors are first put on a grid of whole numbers, ``floor(steps * x)``, so copies that
differ by rounding count once and sums are exact.  The components are fitted to the
distinct grid vectors:

1. Every task reduces its centred rows, block by block, to the triangular factor of a QR
   factorisation; factors are stacked and reduced again until one is left.  It has the
   singular values of all rows, without their covariance ever being formed.
2. A bidiagonal qd solver turns it into components (:mod:`fundbars.llm.bidiagonal`).
3. A last pass measures the covariance of the whitened rows.

Defined results: vectors that are null, or hold a null or non-finite entry or one above
2**52 / steps, take no part; vectors of each length are fitted apart; directions without
variance are no components, so a table with one distinct vector gives no rows; equal
rows are whitened each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundbars.llm.bidiagonal import right_singular_vectors
from fundbars.llm.vectors import as_matrix, by_length
from fundbars.session import checkpoint_dir

_ROWS = 4096
#: Triangular factors that one task stacks.
_STACKED = 64


@dataclass
class Whitening:
    """What is needed to whiten vectors of one length."""

    rows: int  # distinct vectors that it was fitted to
    sums: np.ndarray  # of each dimension over them
    steps: int
    directions: np.ndarray  # a column for each component, divided by its deviation
    explained: np.ndarray  # share of each component in the whole variance
    identity_error: float = 0.0  # largest entry of the whitened rows' covariance less the identity

    def centred(self, grid: np.ndarray) -> np.ndarray:
        """The rows times their number, less the sums: exact whole numbers."""
        if self.rows * (np.abs(grid).max(initial=0) + 1) < 2**61:
            return grid * self.rows - self.sums.astype(np.int64)
        return grid.astype(object) * self.rows - self.sums

    def deviations(self, grid: np.ndarray) -> list[int | None]:
        """Sum of squares of the centred rows; null beyond 64 bits."""
        centred = self.centred(grid)
        if float(np.abs(centred).max(initial=0)) ** 2 * grid.shape[1] >= 2**62:
            return [x if x < 2**63 else None for x in (centred.astype(object) ** 2).sum(axis=1)]
        return (centred**2).sum(axis=1).tolist()

    def whiten(self, grid: np.ndarray) -> np.ndarray:
        return (self.centred(grid).astype(float) / self.rows) @ self.directions


def _grid(column: pa.Array, steps: int) -> np.ndarray:
    return np.floor(as_matrix(column) * steps).astype(np.int64)


def _from_bytes(column: pa.Array) -> Iterator[np.ndarray]:
    """The grid vectors of a binary column, some at a time."""
    for low in range(0, len(column), _ROWS):
        part = column.slice(low, _ROWS).to_pylist()
        yield np.frombuffer(b"".join(part), np.int64).reshape(len(part), -1)


def _summed(rows: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> list:
    """Sums over all rows of the list of numbers that ``measure`` gives for some of them."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for grid in _from_bytes(batch.column(0)):
                values = measure(grid)
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values)], ["place", "value"])

    exact = {"bigint": "decimal(38,0)"}.get(kind, kind)
    found = rows.select("grid").mapInArrow(add, f"place bigint, value {kind}").groupBy("place").agg(F.sum(F.col("value").cast(exact)).alias("value"))
    return [r.value for r in found.orderBy("place").collect()]


def _triangle(rows: DataFrame, fit: Whitening, width: int) -> np.ndarray:
    """The triangular factor of all centred rows."""

    def factor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        r = np.zeros((0, width))
        for batch in batches:
            for grid in _from_bytes(batch.column(0)):
                r = np.linalg.qr(np.vstack([r, fit.centred(grid).astype(float) / fit.rows]), mode="r")
        if len(r):
            yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId()]), pa.array([r.tobytes()])], ["part", "r"])

    def stack(table: pa.Table) -> pa.Table:
        r = np.zeros((0, width))
        for other in table.column("r").to_pylist():
            r = np.linalg.qr(np.vstack([r, np.frombuffer(other).reshape(-1, width)]), mode="r")
        return pa.table({"part": table.column("part")[:1], "r": [r.tobytes()]})

    found = rows.select("grid").mapInArrow(factor, "part bigint, r binary").checkpoint()
    left = found.count()
    while left > 1:
        left = -(-left // _STACKED)
        found = found.groupBy(F.pmod(F.xxhash64("part"), F.lit(left))).applyInArrow(stack, "part bigint, r binary").checkpoint()
    r = np.zeros((width, width))
    for row in found.collect():
        part = np.frombuffer(row.r).reshape(-1, width)
        r[: len(part)] = part
    return r


def fit_whitening(vectors: DataFrame, width: int, components: int = 16, steps: int = 64) -> Whitening | None:
    """Whitening of the column ``embedding`` of vectors with ``width`` entries; None without any."""

    def put(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([x.tobytes() for x in _grid(batch.column(0), steps)], pa.binary())], ["grid"])

    grid = vectors.select("embedding").mapInArrow(put, "grid binary").distinct().checkpoint()
    n = grid.count()
    if not n or not width:
        return None
    sums = np.array([int(x) for x in _summed(grid, lambda x: x.sum(axis=0), "bigint")], object)
    fit = Whitening(n, sums, steps, np.zeros((width, 0)), np.zeros(0))
    values, directions = right_singular_vectors(_triangle(grid, fit, width), components)
    count = directions.shape[1]
    fit.directions = directions / np.sqrt(values[:count] / n)
    fit.explained = values[:count] / max(values.sum(), np.finfo(float).tiny)
    if count:
        products = _summed(grid, lambda x: (fit.whiten(x).T @ fit.whiten(x)).ravel(), "double")
        fit.identity_error = float(np.abs(np.reshape(products, (count, count)) / n - np.eye(count)).max())
    return fit


def whiten_vectors(vectors: DataFrame, components: int = 16, steps: int = 64, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """A row for each vector and component: vec_id, component, n, deviation, whitened, explained and identity_error.

    Components are numbered from 1 by falling variance.  ``n`` distinct grid vectors were
    fitted; ``deviation`` is the sum of squares of ``n`` times the grid vector less their
    sums (null beyond 64 bits), ``explained`` the component's share of the variance, and
    ``identity_error`` how far the whitened rows' covariance is from the identity.
    """
    checkpoint_dir(vectors.sparkSession)
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(embedding).alias("embedding")).where(F.col("embedding").isNotNull())
    rows = rows.where(F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) * steps < 2.0**52)))
    found = []
    for part, _ in by_length(rows):
        width = (part.select(F.size("embedding")).first() or [0])[0]
        fit = fit_whitening(part.select("embedding"), width, components, steps)
        found.append(_whitened(part, fit or Whitening(0, np.zeros(0), steps, np.zeros((0, 0)), np.zeros(0))))
    return reduce(DataFrame.union, found)


def _whitened(rows: DataFrame, fit: Whitening) -> DataFrame:
    count = len(fit.explained)

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(low, _ROWS) for low in range(0, len(batch) if count else 0, _ROWS)):
                grid = _grid(part.column(1), fit.steps)
                each = pa.array(np.repeat(np.arange(len(part)), count))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0).take(each),
                        pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(part))),
                        pa.array(np.full(len(each), fit.rows)),
                        pa.array(fit.deviations(grid), pa.int64()).take(each),
                        pa.array(fit.whiten(grid).ravel()),
                        pa.array(np.tile(fit.explained, len(part))),
                        pa.array(np.full(len(each), fit.identity_error)),
                    ],
                    ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
                )

    id_type = rows.schema["vec_id"].dataType.simpleString()
    return rows.mapInArrow(whiten, f"vec_id {id_type}, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double")
