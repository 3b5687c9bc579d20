"""Removal of passages that occur more than once in a corpus.

A window is ``window`` consecutive words of one document.  Every word covered by a
window whose words also stand somewhere else, in the same document or another, is
removed; windows are judged on the texts as given.

A window holds one whole block of about half its length that starts at a multiple
of that length.  So repeats are found in two steps:

1. *Anchors.*  These blocks are the reference blocks, one for every 18 words at 35.
   The block-sized run from every word on probes them, by a 32-bit fingerprint.
   A window can only be repeated if a probe from elsewhere met its anchor.
2. *Extension.*  Around the anchors that were met, every window is looked up by a
   64-bit hash.  Windows that overlap join up to maximal repeats.

Both steps ask the same question: which of these hashes occur elsewhere?  A task
answers it for its own documents first.  Each distinct hash then goes to its bucket
once for every chunk of documents, so a passage that stands in a third of all
documents costs no more than any other, and the answer comes back as places.
Texts are shuffled once; all steps read that shuffle.

Defined results: a null text has no words; a document shorter than a window keeps
all its words; a row that is there twice repeats itself.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundbars.llm.arrays import Words, expand, squeeze, text_chunks

#: Words whose hashes a task gathers before it sends them off.
CHUNK_WORDS = 1_000_000
#: Bytes of text whose hashes one bucket compares.
BUCKET_BYTES = 64_000_000

_SENT = pa.schema(
    [("bucket", pa.int32()), ("chunk", pa.int64()), ("values", pa.binary()), ("asking", pa.binary()), ("items", pa.binary()), ("keys", pa.list_(pa.int64())), ("counts", pa.binary()), ("places", pa.binary()), ("known", pa.binary())]
)
_SENT_DDL = "bucket int, chunk bigint, values binary, asking binary, items binary, keys array<bigint>, counts binary, places binary, known binary"
_RUNS_DDL = "key bigint, firsts array<int>, lengths array<int>"


class _Chunk:
    """Items (places in documents) with a hash each, and further hashes to compare them with."""

    def __init__(self) -> None:
        self.keys: list[int] = []
        self.counts: list[np.ndarray] = []
        self.places: list[np.ndarray] = []
        self.hashes: list[np.ndarray] = []
        self.others: list[np.ndarray] = []
        self.size = 0

    def add(self, keys: list[int], counts: np.ndarray, places: np.ndarray, hashes: np.ndarray, others: np.ndarray) -> None:
        self.keys += keys
        for held, new in ((self.counts, counts), (self.places, places), (self.hashes, hashes), (self.others, others)):
            held.append(new)
        self.size += len(hashes) + len(others)

    def sent(self, number: int, buckets: int) -> pa.RecordBatch:
        """One row for each bucket with the distinct hashes, and one for the items themselves."""
        items = np.concatenate(self.hashes)
        values, index, times = np.unique(np.concatenate([items, *self.others]), return_inverse=True, return_counts=True)
        index = index[: len(items)]
        known = times[index] > 1
        # The item behind each value; a value that this chunk has once has one item at most.
        item = np.full(len(values), -1)
        item[index[~known]] = np.flatnonzero(~known)
        bucket = (values % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        ends = np.searchsorted(bucket[order], np.arange(buckets + 1))
        rows = []
        for b, (low, high) in enumerate(zip(ends[:-1], ends[1:], strict=True)):
            if high > low:
                mine = item[order[low:high]]
                asking = np.flatnonzero(mine >= 0)
                rows.append({"bucket": b, "chunk": number, "values": squeeze(values[order[low:high]] // np.uint64(buckets)), "asking": squeeze(asking), "items": squeeze(mine[asking])})
        about = {"keys": self.keys, "counts": squeeze(np.concatenate(self.counts)), "places": squeeze(np.concatenate(self.places)), "known": np.packbits(known).tobytes()}
        rows.append({"bucket": number % buckets, "chunk": number} | about)
        return pa.RecordBatch.from_pylist(rows, _SENT)


def _contained(values: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Which values are in a sorted array."""
    return np.searchsorted(among, values, side="right") > np.searchsorted(among, values, side="left")


def _answer(table: pa.Table) -> pa.Table:
    """For one bucket: the items whose hash another chunk has too."""
    rows = [(row, expand(row["values"])) for row in table.select(["values", "asking", "items"]).to_pylist() if row["values"] is not None]
    values = np.sort(np.concatenate([v for _, v in rows])) if rows else np.empty(0, np.int64)
    shared = values[1:][values[1:] == values[:-1]]
    found = iter([squeeze(expand(row["items"])[_contained(v[expand(row["asking"])], shared)]) for row, v in rows])
    items = pa.array([None if x is None else next(found) for x in table.column("values").to_pylist()], pa.binary())
    return table.select(["chunk", "keys", "counts", "places", "known"]).append_column("items", items)


def _gather(table: pa.Table) -> pa.Table:
    """For one chunk: the places of repeated items in each document, as runs of consecutive ones."""
    rows = table.to_pylist()
    about = next(row for row in rows if row["keys"] is not None)
    places = expand(about["places"])
    hit = np.unpackbits(np.frombuffer(about["known"], np.uint8), count=len(places)).astype(bool)
    for row in rows:
        if row["items"] is not None:
            hit[expand(row["items"])] = True
    document = np.repeat(np.arange(len(about["keys"])), expand(about["counts"]))[hit]
    places = places[hit]
    begins = np.flatnonzero(np.append(True, (np.diff(document) != 0) | (np.diff(places) != 1))[: len(places)])
    lengths = np.diff(np.append(begins, len(places)))
    documents, at = np.unique(document[begins], return_index=True)
    ends = pa.array(np.append(at, len(begins)), pa.int32())
    runs = [pa.ListArray.from_arrays(ends, pa.array(x, pa.int32())) for x in (places[begins], lengths)]
    return pa.table([pa.array(np.array(about["keys"], np.int64)[documents]), *runs], ["key", "firsts", "lengths"])


def _repeated(documents: DataFrame, items: Callable[[pa.RecordBatch], Iterator[tuple]], buckets: int, chunk_words: int) -> DataFrame:
    """Runs of places whose hash occurs elsewhere, for the items that ``items`` finds in a batch (the arguments of ``_Chunk.add``)."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, chunk = TaskContext.get().partitionId() << 32, _Chunk()
        for batch in batches:
            for found in items(batch):
                chunk.add(*found)
                if chunk.size >= chunk_words:
                    yield chunk.sent(number, buckets)
                    number, chunk = number + 1, _Chunk()
        if chunk.keys:
            yield chunk.sent(number, buckets)

    answered = documents.mapInArrow(send, _SENT_DDL).groupBy("bucket").applyInArrow(_answer, "chunk bigint, keys array<bigint>, counts binary, places binary, known binary, items binary")
    runs = answered.groupBy("chunk").applyInArrow(_gather, _RUNS_DDL)
    # Rows that are there twice have one key, and the same runs.
    return runs.dropDuplicates(["key"])


def _covered(firsts: list[int] | None, lengths: list[int], n: int, window: int) -> np.ndarray:
    """Which of ``n`` words are covered by a window that starts in one of the runs."""
    covered = np.zeros(n, bool)
    for first, length in zip(firsts or (), lengths or (), strict=True):
        covered[first : first + length + window - 1] = True
    return covered


def remove_repeated_passages(documents: DataFrame, window: int = 50, text: str = "text", chunk_words: int = CHUNK_WORDS) -> DataFrame:
    """Every row as struct ``row``, with ``n_words``, ``n_removed`` and ``kept`` (the words left, joined by a space).

    The number of buckets grows with the texts; ``chunk_words`` bounds what a task gathers before it sends.
    """
    block = (window + 1) // 2
    size = documents.agg(F.sum(F.octet_length(text).cast("bigint"))).first()[0] or 0
    buckets = max(int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // BUCKET_BYTES))

    def anchors(batch: pa.RecordBatch) -> Iterator[tuple]:
        keys = batch.column(0).to_pylist()
        for row, data, offsets in text_chunks(batch.column(1).field(text)):
            words = Words(data, offsets)
            runs = words.sequences(block)
            n = np.diff(words.first)
            place = np.arange(len(runs)) - np.repeat(words.first[:-1], n)[: len(runs)]
            left = np.repeat(n, n)[: len(runs)] - place
            whole = (left >= block) & (left + place >= window)
            # Beside its bucket, 32 bits of a hash will do: a false meeting only has more windows looked up.
            runs = (runs >> np.uint64(32)) * np.uint64(buckets) + (runs & np.uint64(0xFFFFFFFF)) % np.uint64(buckets)
            anchor = whole & (place % block == 0)
            counts = np.diff(np.append(0, np.cumsum(anchor))[np.minimum(words.first, len(runs))])
            yield keys[row : row + len(n)], counts, place[anchor] // block, runs[anchor], runs[whole & ~anchor]

    def windows(batch: pa.RecordBatch) -> Iterator[tuple]:
        keys, firsts, lengths = (batch.column(i).to_pylist() for i in (0, 2, 3))
        for row, data, offsets in text_chunks(batch.column(1).field(text)):
            words = Words(data, offsets)
            runs = words.sequences(window)
            places = []
            for k in range(row, row + len(offsets) - 1):
                n = words.first[k - row + 1] - words.first[k - row] - window + 1
                met = np.zeros(max(n, 0), bool)
                for first, length in zip(firsts[k], lengths[k], strict=True):
                    met[max(0, (first - 1) * block + 1) : (first + length - 1) * block + 1] = True
                places.append(np.flatnonzero(met))
            counts = np.array([len(p) for p in places])
            at = np.concatenate([p + low for p, low in zip(places, words.first, strict=False)])
            yield keys[row : row + len(places)], counts, np.concatenate(places), runs[at] if len(at) else runs[:0], runs[:0]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            firsts, lengths = (batch.column(i).to_pylist() for i in (2, 3))
            for row, data, offsets in text_chunks(batch.column(1).field(text)):
                words, raw, results = Words(data, offsets), data.tobytes(), []
                for k, (low, high) in enumerate(zip(words.first[:-1], words.first[1:], strict=True), row):
                    keep = ~_covered(firsts[k], lengths[k], high - low, window)
                    spans = zip(words.begin[low:high][keep].tolist(), words.end[low:high][keep].tolist(), strict=True)
                    results.append((int(high - low), int(high - low - keep.sum()), b" ".join([raw[a:b] for a, b in spans]).decode()))
                yield pa.RecordBatch.from_arrays([batch.column(1).slice(row, len(results)), *(pa.array(x, t) for x, t in zip(zip(*results, strict=True), (pa.int64(), pa.int64(), pa.string()), strict=True))], ["row", "n_words", "n_removed", "kept"])

    # All three readers take the same columns, so Spark shuffles the texts once.
    rows = documents.select(F.struct("*").alias("row")).select(F.xxhash64("row").alias("key"), "row").repartition(buckets, "key")
    met = _repeated(rows.sortWithinPartitions("key"), anchors, buckets, chunk_words)
    repeats = _repeated(rows.join(met, "key").sortWithinPartitions("key"), windows, buckets, chunk_words)
    kept = [T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()), T.StructField("kept", T.StringType())]
    return rows.join(repeats, "key", "left").mapInArrow(cut, T.StructType([rows.schema["row"], *kept]))
