"""Scores of texts by a probabilistic suffix tree over words.

The tree's states are contexts of no, one or two words before the next one.

1. *Counts.*  Every word, and every word after one and after two others, is counted over
   all training texts.
2. *Divergence test.*  A context that stands in the training texts at least ``min_count``
   times stays a state if it predicts its next words better than the context without its
   first word does: the gain in log-likelihood over all its places, each judged without
   its own count, must pass ``min_gain``.
3. *Smoothing.*  A state's next-word distribution is its counts plus those of the
   shorter context's distribution, weighted by ``priors``.  The empty context has add-half
   estimates, with one share for all unknown words.
4. *Scoring.*  Each word is scored by the longest context before it that is a state.

Texts are cut into words once.  Their hashes travel in chunks of documents, which ask for
the totals of their own contexts only (:mod:`fundbars.llm.chunk_totals`), so no task and
no driver holds the model, which grows with the corpus.  All steps read one shuffle of
the chunks.

Words are runs of characters other than space and 0x09-0x0D, A-Z count as small, and
every text ends with one more token.  Defined results: a null text is empty; without
training texts nothing is known and every token has the probability 1; equal rows are
scored each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundbars.llm.arrays import Words, expand, expand_small, mix, squeeze, squeeze_small, text_chunks
from fundbars.llm.chunk_totals import chunk_totals, read_totals

#: Weight of the shorter context's estimate, for contexts of one and of two words.
PRIORS = (1000.0, 50.0)
#: How often a context stands in the training texts, and its gain in log-likelihood
#: (natural logarithm), from which on it is a state.
MIN_COUNT = 8
MIN_GAIN = 3.0
#: Bytes of text in a chunk; in larger ones more words come back, but a task holds them all.
CHUNK_BYTES = 3_000_000
#: Bytes of text whose totals one bucket forms, and whose chunks one task reads.
BUCKET_BYTES = 10_000_000
TASK_BYTES = 32_000_000

_END = np.uint64(0x452821E638D01377)
_START = np.uint64(0xBE5466CF34E90C6C)
_TURN = np.uint64(0x9E3779B97F4A7C15)
_HALF = np.uint64(1 << 63)
#: Keys above all others, under which chunks add up sizes of the whole corpus.
_SIZES = np.array([(1 << 64) - 3, (1 << 64) - 1], np.uint64)
#: Gains are summed as whole numbers of this size.
_GAIN_UNIT = 1e-2


def _tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens of some texts, and the number of tokens of each."""
    words = Words(data, offsets, fold_case=True)
    counts = np.diff(words.first)
    tokens = np.full(len(words.hash) + len(counts), _END)
    tokens[np.arange(len(words.hash)) + np.repeat(np.arange(len(counts)), counts)] = words.hash
    return tokens, counts + 1


class _Chunk:
    """The tokens of some documents and what is known of them so far.

    ``keys[n]`` names each token after n others.  A token's context of one word is the
    token before it, and one of two words that token after its own first word, so
    contexts need no keys of their own but at the start of a text.

    A single word's key has 63 bits, so its count is exact.  Others have ``key_bits``,
    enough for few in a million to be taken for others.
    """

    def __init__(self, row: dict, model: dict):
        self.row, self.model = row, model
        words, index = expand(row["words"]).view(np.uint64), expand_small(row["tokens"])
        self.counts = expand(row["counts"])
        self.starts = np.cumsum(self.counts) - self.counts
        self.training = np.repeat(np.unpackbits(np.frombuffer(row["training"], np.uint8), count=len(self.counts)).astype(bool), self.counts)
        token = words[index]
        one = self.shifted(token, _START)
        pair = mix(token * _TURN + one)
        triple = mix(pair * _TURN + self.shifted(one, _END))
        self.keys = [token >> np.uint64(1), self._short(pair), self._short(triple)]

    def _short(self, x: np.ndarray) -> np.ndarray:
        low = np.uint64(63 - self.model["key_bits"])
        return (x >> np.uint64(1) >> low << low) | _HALF

    def shifted(self, of_tokens: np.ndarray, at_start: np.uint64 | int) -> np.ndarray:
        """What the token before each one has, and ``at_start`` for the first of a text."""
        before = np.append(of_tokens[:1], of_tokens[:-1])
        before[self.starts] = at_start
        return before

    def _distinct(self, keys: list[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray]]:
        found, place = np.unique(np.concatenate(keys), return_inverse=True)
        return found, np.split(place, np.cumsum([len(k) for k in keys])[:-1])

    def words_and_pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Counts in this chunk; with them the sizes of the training texts."""
        keys, places = self._distinct(self.keys[:2])
        n = np.bincount(np.concatenate([p[self.training] for p in places]), minlength=len(keys))
        return np.append(keys, _SIZES), np.append(n, [self.row["tokens_here"], self.row["texts_here"]])

    def count_short(self) -> None:
        """Read the counts of words and pairs, ``n``, and of all contexts, ``of``."""
        totals = read_totals(self.row["short"])
        self.n_training, texts = totals[-2:].tolist()
        self.n = [totals[p].astype(float) for p in self._distinct(self.keys[:2])[1]]
        self.of = [self.shifted(n, texts) for n in self.n]
        self.often = [of >= self.model["min_count"] for of in self.of]

    def triples(self) -> tuple[np.ndarray, np.ndarray]:
        """Those whose context can be a state, and the number of distinct words."""
        self.count_short()
        keys, (place,) = self._distinct([self.keys[2][self.often[1]]])
        n = np.bincount(place[self.training[self.often[1]]], minlength=len(keys))
        return np.append(keys, _SIZES[1]), np.append(n, self.row["found"])

    def count_long(self) -> None:
        self.count_short()
        n, totals = np.zeros(len(self.training)), read_totals(self.row["long"])
        self.known = int(totals[-1])
        n[self.often[1]] = totals[self._distinct([self.keys[2][self.often[1]]])[1][0]]
        self.n.append(n)

    def estimates(self, without: bool = False) -> list[np.ndarray]:
        """Each token's probability after no, one and two words; ``without`` leaves one count of its own out."""
        less = 1.0 if without else 0.0
        found = [(np.maximum(self.n[0] - less, 0) + 0.5) / (self.n_training + 0.5 * (self.known + 1))]
        for n, of, prior in zip(self.n[1:], self.of, self.model["priors"], strict=True):
            found.append((np.maximum(n - less, 0) + prior * found[-1]) / (np.maximum(of - less, 0) + prior))
        return found

    def contexts(self) -> tuple[np.ndarray, list[np.ndarray]]:
        """Distinct contexts that can be states, and for either length the places of those before a token."""
        starts = _START | _HALF, _TURN | _HALF
        keys = [self._short(self.shifted(k, s) << np.uint64(n == 0))[o] for n, (k, s, o) in enumerate(zip(self.keys, starts, self.often, strict=False))]
        # The two lengths differ in the lowest bit that counts.
        low = np.uint64(1 << 63 - self.model["key_bits"])
        return self._distinct([keys[0] | low, keys[1] & ~low])

    def gains(self) -> tuple[np.ndarray, np.ndarray]:
        self.count_long()
        keys, places = self.contexts()
        logs = np.log(self.estimates(without=True))
        total = np.zeros(len(keys))
        for length, (often, place) in enumerate(zip(self.often, places, strict=True)):
            gain = np.where(self.training, logs[length + 1] - logs[length], 0)[often]
            total += np.bincount(place, gain, minlength=len(keys))
        return keys, np.rint(total / _GAIN_UNIT).astype(np.int64)

    def scores(self) -> list[np.ndarray]:
        """Known tokens, base score and score of each document."""
        self.count_long()
        is_state = read_totals(self.row["gains"]) > 0
        logs = np.log10(self.estimates())
        best = logs[0].copy()
        for log, often, place in zip(logs[1:], self.often, self.contexts()[1], strict=True):
            state = np.zeros(len(often), bool)
            state[often] = is_state[place]
            best[state] = log[state]
        return [np.add.reduceat(x, self.starts) for x in ((self.n[0] > 0).astype(np.int64), logs[0], best)]


def _chunks(documents: DataFrame) -> DataFrame:
    """One row for some documents each, from rows of doc_id, training and text."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for row, data, offsets in text_chunks(batch.column(2), CHUNK_BYTES):
                tokens, counts = _tokens(data, offsets)
                words, index, times = np.unique(tokens, return_inverse=True, return_counts=True)
                order = np.argsort(-times, kind="stable")
                rank = np.empty(len(order), np.int64)
                rank[order] = np.arange(len(order))
                training = np.array(batch.column(1).slice(row, len(counts)).to_pylist(), bool)
                # Frequent words have small numbers.
                about = [squeeze(words[order].view(np.int64)), squeeze_small(rank[index]), squeeze(counts), np.packbits(training).tobytes()]
                ids = pa.ListArray.from_arrays(pa.array([0, len(counts)], pa.int32()), batch.column(0).slice(row, len(counts)))
                sizes = [int(counts[training].sum()), int(training.sum())]
                yield pa.RecordBatch.from_arrays([pa.array([number]), ids, *(pa.array([x], pa.binary()) for x in about), *(pa.array([x]) for x in sizes)], names)
                number += 1

    id_type = documents.schema["doc_id"].dataType
    names = ["chunk", "doc_ids", "words", "tokens", "counts", "training", "tokens_here", "texts_here"]
    types = [T.LongType(), T.ArrayType(id_type), *[T.BinaryType()] * 4, *[T.LongType()] * 2]
    return documents.mapInArrow(cut, T.StructType([T.StructField(n, t) for n, t in zip(names, types, strict=True)]))


def score_documents(
    documents: DataFrame, is_training: Column, doc_id: str = "doc_id", text: str = "text",
    priors: tuple[float, float] = PRIORS, min_count: int = MIN_COUNT, min_gain: float = MIN_GAIN,
) -> DataFrame:
    """One row per document: doc_id, n_tokens, n_known, train_tokens, base_score and score.

    The model learns from the rows where ``is_training`` holds.  ``score`` is the decimal
    logarithm of the text's probability; ``base_score`` is that of the empty context alone,
    and ``n_known`` counts the tokens that stand in a training text.
    """
    rows = documents.select(F.col(doc_id).alias("doc_id"), F.coalesce(is_training, F.lit(False)).alias("training"), F.col(text).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text").cast("bigint"))).first()[0] or 0
    least = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets, tasks = max(least, -(-size // BUCKET_BYTES)), max(least, -(-size // TASK_BYTES))
    model = {"priors": priors, "min_count": max(min_count, 2), "key_bits": min(62, (size // 6).bit_length() + 20)}

    # Joins would put this filter below the shuffle; here all readers have it and share one shuffle.
    chunks = _chunks(rows).where("chunk is not null").repartition(tasks, "chunk")
    short = chunk_totals(chunks, lambda row: _Chunk(row, model).words_and_pairs(), buckets, "short")
    counted = chunks.join(short, "chunk")
    long = chunk_totals(counted, lambda row: _Chunk(row, model).triples(), buckets, "long")
    counted = counted.join(long.drop("found"), "chunk")
    gains = chunk_totals(counted, lambda row: _Chunk(row, model).gains(), buckets, "gains", above=round(min_gain / _GAIN_UNIT))
    ready = counted.join(gains.drop("found"), "chunk", "left")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                row = {n: batch.column(n)[k].as_py() for n in batch.schema.names if n != "doc_ids"}
                chunk = _Chunk(row, model)
                known, base, best = chunk.scores()
                learned = np.full(len(known), chunk.n_training)
                yield pa.RecordBatch.from_arrays([batch.column("doc_ids")[k].values, *map(pa.array, (chunk.counts, known, learned, base, best))], names)

    names = ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    types = [rows.schema["doc_id"].dataType, T.LongType(), T.LongType(), T.LongType(), T.DoubleType(), T.DoubleType()]
    return ready.mapInArrow(score, T.StructType([T.StructField(n, t) for n, t in zip(names, types, strict=True)]))
