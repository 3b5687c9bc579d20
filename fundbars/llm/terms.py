"""Counts of a text's terms by length-bucketed packing.

A term is a run of letters A-Z, a-z and of characters beyond ASCII, with A-Z made small.
Terms of up to 8 bytes are packed into one unsigned 64-bit word and those of up to 16 into
two, read from the text's bytes in one step each.  Such terms are put in order by a radix
sort over 16-bit digits, and equal ones, then lying together, are counted as runs.  Longer
terms are sorted as bytes, those of each length apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_LETTERS = np.zeros(256, np.uint8)
_LETTERS[128:] = np.arange(128, 256)
_LETTERS[65:91] = _LETTERS[97:123] = np.arange(97, 123)
#: Words with their lowest n bytes set.
_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def radix_order(digits: list[np.ndarray]) -> np.ndarray:
    """Stable order by unsigned integers, the last of them weighing most."""
    order = np.arange(len(digits[0]))
    for number in digits:
        for part in np.ascontiguousarray(number).view(np.uint16).reshape(len(number), -1).T:
            part = part[order]
            # A digit that is the same everywhere orders nothing; others are sorted by counting.
            if len(part) and (part != part[0]).any():
                order = order[np.argsort(part, kind="stable")]
    return order


def _cut(data: np.ndarray, begin: np.ndarray, length: np.ndarray) -> pa.Array:
    """These spans of bytes as strings."""
    ends = np.cumsum(length)
    place = np.arange(ends[-1] if len(ends) else 0) + np.repeat(begin - ends + length, length)
    offsets = np.append(0, ends).astype(np.int32)
    return pa.StringArray.from_buffers(len(begin), pa.py_buffer(offsets), pa.py_buffer(data[place]))


def count_terms(data: np.ndarray, offsets: np.ndarray, group: np.ndarray) -> Iterator[tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]]:
    """(groups, terms, counts, texts) of some texts, given as bytes with offsets and a group for each.

    ``counts`` tells how often a term stands in texts of its group, ``texts`` in how many.
    Every term of a group comes once.
    """
    letters = np.zeros(len(data) + 16, np.uint8)
    letters[: len(data)] = _LETTERS[data]
    there = letters[: len(data)] != 0
    opens, closes = there.copy(), there.copy()
    opens[1:] &= ~there[:-1]
    closes[:-1] &= ~there[1:]
    some = offsets[1:] > offsets[:-1]
    starts, last = offsets[:-1][some], offsets[1:][some] - 1
    opens[starts], closes[last] = there[starts], there[last]
    begin = np.flatnonzero(opens)
    length = np.flatnonzero(closes) + 1 - begin
    text = np.searchsorted(offsets, begin, side="right") - 1
    of = group.astype(np.uint32)[text]
    words = np.ndarray(len(data) + 9, "<u8", letters, strides=(1,))

    def runs(pick: np.ndarray, keys: list[np.ndarray]) -> tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]:
        """Counts of the picked terms, whose equal ``keys`` and groups lie together."""
        new = np.append(True, np.any([k[1:] != k[:-1] for k in [*keys, of[pick]]], axis=0))
        first = np.flatnonzero(new)
        # Within a run texts are in ascending order, as in the data.
        texts = np.add.reduceat((new | np.append(True, text[pick][1:] != text[pick][:-1])).astype(np.int64), first)
        at = pick[first]
        return of[at], _cut(letters, begin[at], length[at]), np.diff(np.append(first, len(pick))), texts

    for low, high in ((0, 8), (8, 16)):
        pick = np.flatnonzero((length > low) & (length <= high))
        if len(pick):
            keys = [words[begin[pick] + k] & _MASKS[np.clip(length[pick] - k, 0, 8)] for k in range(0, high, 8)]
            order = radix_order([of[pick], *keys])
            yield runs(pick[order], [k[order] for k in keys])
    long = np.flatnonzero(length > 16)
    for n in np.unique(length[long]):
        pick = long[length[long] == n]
        spelled = letters[begin[pick][:, None] + np.arange(n)].view(f"S{n}").ravel()
        order = np.lexsort((of[pick], spelled))
        yield runs(pick[order], [spelled[order]])
