"""Vectorised building blocks shared by the text operators.

Everything here works on whole Arrow batches inside a task: texts are one
byte buffer with offsets, words are spans in it, and word sequences are
64-bit hashes made from prefix sums, so no Python loop runs over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once inside a task; one longer text is still handled whole.
CHUNK_BYTES = 2_000_000

_ODD = np.uint64(0x9E3779B97F4A7C15)
_WORD_BASE = np.uint64(0xD1342543DE82EF95)
_SEQUENCE_BASE = np.uint64(0xDA942042E4DD58B5)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers over all bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def distinct(x: np.ndarray) -> np.ndarray:
    """Distinct values in ascending order; by sorting, which beats hashing on short arrays."""
    x = np.sort(x)
    return x[np.append(True, x[1:] != x[:-1])] if len(x) else x


def powers(base: np.uint64, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    out = np.full(max(n, 1), base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


@lru_cache(maxsize=2)
def _byte_values(fold_case: bool) -> np.ndarray:
    """A random 64-bit value for each byte; separators count nothing."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)
    values[[0x20, *range(0x09, 0x0E)]] = 0
    if fold_case:
        values[65:91] = values[97:123]
    return values


def text_chunks(column: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of runs of rows; a null text counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1
        end = min(max(end, row + 1), len(column))
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


class Words:
    """The words of some texts: runs of bytes other than space and 0x09-0x0D.

    ``begin`` and ``end`` are byte positions, ``first`` the number of the first
    word of each text (one more entry than texts), ``hash`` a hash per word.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, fold_case: bool = False):
        values = _byte_values(fold_case)[data]
        filled = values != 0
        opens, closes = filled.copy(), filled.copy()
        opens[1:] &= ~filled[:-1]
        closes[:-1] &= ~filled[1:]
        some = offsets[1:] > offsets[:-1]
        opens[offsets[:-1][some]] = filled[offsets[:-1][some]]
        closes[offsets[1:][some] - 1] = filled[offsets[1:][some] - 1]
        self.begin = np.flatnonzero(opens)
        self.end = np.flatnonzero(closes) + 1
        self.first = np.searchsorted(self.begin, offsets)
        if len(self.begin):
            place = np.zeros(len(data), dtype=np.int64)
            place[self.begin] = self.begin
            place = np.arange(len(data)) - np.maximum.accumulate(place)
            values *= powers(_WORD_BASE, int(place.max()) + 1)[place]
            self.hash = mix(np.add.reduceat(values, self.begin))
        else:
            self.hash = np.empty(0, np.uint64)

    def sequences(self, length: int) -> np.ndarray:
        """Hash of the ``length`` words from each word on; it may run into the next text.

        Only entries whose ``length`` words lie within one text are of use.
        """
        n = len(self.hash)
        if n < length:
            return np.empty(0, np.uint64)
        sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(self.hash * powers(_SEQUENCE_BASE, n), out=sums[1:])
        inverse = np.uint64(pow(int(_SEQUENCE_BASE), -1, 1 << 64))
        return mix((sums[length:] - sums[:-length]) * powers(inverse, n)[: n - length + 1])


def squeeze(numbers: np.ndarray) -> bytes:
    """Integers as differences, their bytes sorted by significance and compressed."""
    steps = np.diff(numbers.astype("<i8"), prepend=0)
    # The sign goes to the lowest bit, so small steps back are small numbers too.
    planes = ((steps << 1) ^ (steps >> 63)).view(np.uint8).reshape(-1, 8).T
    return len(numbers).to_bytes(8, "little") + pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def squeeze_small(numbers: np.ndarray) -> bytes:
    """Mostly small integers, whose differences would be no smaller; for :func:`expand_small`."""
    return squeeze(np.cumsum(numbers))


def expand_small(squeezed: bytes) -> np.ndarray:
    return np.diff(expand(squeezed), prepend=0)


def expand(squeezed: bytes) -> np.ndarray:
    """The integers that were squeezed."""
    n = int.from_bytes(squeezed[:8], "little")
    planes = np.frombuffer(pa.decompress(squeezed[8:], 8 * n, codec="zstd", asbytes=True), np.uint8)
    steps = np.ascontiguousarray(planes.reshape(8, n).T).view("<u8").ravel()
    return np.cumsum((steps >> np.uint64(1)).astype(np.int64) ^ -(steps & np.uint64(1)).astype(np.int64))
