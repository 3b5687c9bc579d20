"""Byte-level byte-pair encoding and decoding with an index of pair occurrences.

All words that a task meets for the first time are encoded together.  Their bytes
form one long row of symbols, and an index maps every pair that has a merge rule to
all its positions.  The rules with positions are applied in ascending rank, each at
all its positions at once, and the pairs that a merge creates join the lists of
their own rules.  The work grows with the number of merges, however long a word is.

Defined results: a null or empty text has no ids and decodes to an empty text; the
strings of added tokens in a text become those tokens, as in the ``tokenizers``
library; bytes that aren't valid UTF-8 decode to U+FFFD.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundbars.llm.arrays import distinct
from fundbars.llm.tokens import WordwiseEncoder

#: Rows whose texts and ids a worker holds at once.
TEXTS_AT_ONCE = 1000

#: How byte-level vocabularies split a text before merging.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"""


def _byte_letters() -> list[str]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = iter(range(256, 512))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


class PairMerger:
    """The vocabulary and merge rules of a byte-level ``tokenizers`` file."""

    def __init__(self, path: str):
        import regex

        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        vocabulary: dict[str, int] = stored["model"]["vocab"]
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in stored["model"]["merges"]]
        letters = _byte_letters()
        self.of_byte = np.array([vocabulary[x] for x in letters], np.int64)
        self.left, self.right = (np.array([vocabulary[p[i]] for p in pairs], np.int64) for i in (0, 1))
        self.merged = np.array([vocabulary[a + b] for a, b in pairs], np.int64)
        self.width = max(vocabulary.values()) + 1
        keys = self.left * self.width + self.right
        self.rank_of_key = np.argsort(keys, kind="stable")
        self.keys = keys[self.rank_of_key]
        self.added = {t["content"]: t["id"] for t in stored["added_tokens"]}
        self.pattern = regex.compile(WORD_PATTERN)
        self.split_added = regex.compile("(" + "|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) + ")") if self.added else None
        byte = {letter: b for b, letter in enumerate(letters)}
        names = {i: t for t, i in (vocabulary | self.added).items()}
        self.spelled = [bytes(byte[c] for c in name) if all(c in byte for c in name) else name.encode() for name in (names.get(i, "") for i in range(max(names) + 1))]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the rule for each pair, -1 without one."""
        keys = left * self.width + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where((self.keys[at] == keys) & (left >= 0) & (right >= 0), self.rank_of_key[at], -1)

    def merge(self, symbols: np.ndarray, begins: np.ndarray) -> None:
        """Apply all rules within the words that start at ``begins``; merged-away symbols become -1."""
        n = len(symbols) - 1  # the last symbol, -1, stands for the end of every word
        after, before = np.arange(1, n + 2), np.arange(-1, n)
        after[begins[1:] - 1] = n
        after[n - 1 :] = n
        before[begins] = n
        index: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def enter(positions: np.ndarray) -> None:
            ranks = self._ranks(symbols[positions], symbols[after[positions]])
            order = np.argsort(ranks, kind="stable")
            order = order[np.searchsorted(ranks[order], 0) :]
            cuts = np.flatnonzero(np.diff(ranks[order])) + 1
            for group in np.split(order, cuts) if len(order) else ():
                rank = int(ranks[group[0]])
                if rank not in index:
                    index[rank] = []
                    heapq.heappush(active, rank)
                index[rank].append(positions[group])

        enter(np.arange(n))
        while active:
            rank = heapq.heappop(active)
            lists = index.pop(rank)
            first = distinct(lists[0] if len(lists) == 1 else np.concatenate(lists))
            second = after[first]
            # Some of these pairs are gone: an earlier rule took one of their symbols.
            there = (symbols[first] == self.left[rank]) & (symbols[second] == self.right[rank])
            first, second = first[there], second[there]
            if self.left[rank] == self.right[rank] and len(first) > 1:
                # In a row of equal symbols every other pair merges, from the left.
                start = np.append(True, first[1:] != second[:-1])
                number = np.arange(len(first))
                free = (number - np.maximum.accumulate(np.where(start, number, 0))) % 2 == 0
                first, second = first[free], second[free]
            if len(first):
                symbols[first] = self.merged[rank]
                symbols[second] = -1
                third = after[second]
                after[first] = third
                before[third] = first
                enter(np.concatenate([before[first], first]))

    def encode(self, strings: list[str]) -> list[bytes]:
        """The ids of each string as little-endian unsigned 32-bit integers."""
        words: list[bytes] = []
        special: dict[int, int] = {}
        ends = []
        for string in strings:
            parts = self.split_added.split(string) if self.split_added and self.split_added.search(string) else [string]
            for part in parts:
                if part in self.added:
                    special[len(words)] = self.added[part]
                    words.append(b"\0")
                else:
                    words += [w.encode() for w in self.pattern.findall(part)]
            ends.append(len(words))
        if not words:
            return [b""] * len(strings)
        begins = np.cumsum([0, *map(len, words)])
        symbols = np.append(self.of_byte[np.frombuffer(b"".join(words), np.uint8)], -1)
        symbols[begins[list(special)]] = list(special.values())
        self.merge(symbols, begins[:-1])
        left = symbols[:-1] >= 0
        ids = symbols[:-1][left].astype("<u4").tobytes()
        place = 4 * np.append(0, np.cumsum(left))[begins[np.append(0, ends)]]
        return [ids[a:b] for a, b in zip(place[:-1].tolist(), place[1:].tolist(), strict=True)]

    def decode(self, ids: bytes) -> str:
        return b"".join(map(self.spelled.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _merger(path: str) -> tuple[PairMerger, WordwiseEncoder]:
    merger = PairMerger(path)
    return merger, WordwiseEncoder(merger.encode)


def encode_documents(documents: DataFrame, tokenizer: str, text: str = "text", decode: bool = False) -> DataFrame:
    """Every row as struct ``row``, with ``ids``: the whole text's ids, four bytes each, lowest first.

    With ``decode``, the same pass adds ``decoded``: the text that these ids stand for.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger, encoder = _merger(tokenizer)
        for batch in batches:
            for part in (batch.slice(low, TEXTS_AT_ONCE) for low in range(0, len(batch), TEXTS_AT_ONCE)):
                ids = encoder(part.column(0).field(text).to_pylist())
                columns = {"row": part.column(0), "ids": pa.array(ids, pa.binary())}
                if decode:
                    columns["decoded"] = pa.array(map(merger.decode, ids), pa.string())
                yield pa.RecordBatch.from_pydict(columns)

    rows = documents.select(F.struct("*").alias("row"))
    added = [T.StructField("ids", T.BinaryType()), T.StructField("decoded", T.StringType())]
    return rows.mapInArrow(encode, T.StructType([rows.schema["row"], *added[: 1 + decode]]))


def decode_documents(encoded: DataFrame, tokenizer: str, ids: str = "ids") -> DataFrame:
    """Every row as struct ``row``, with ``decoded``: the text that its ids stand for."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger, _ = _merger(tokenizer)
        for batch in batches:
            texts = [merger.decode(x or b"") for x in batch.column(0).field(ids).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["row", "decoded"])

    rows = encoded.select(F.struct("*").alias("row"))
    return rows.mapInArrow(decode, T.StructType([rows.schema["row"], T.StructField("decoded", T.StringType())]))
