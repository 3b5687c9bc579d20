"""Near-duplicate documents by sketches of their word shingles.

A document's set holds its distinct runs of ``shingle_words`` words.  Documents
are linked if their sets' Jaccard similarity reaches ``percent`` per cent.

1. Documents with equal sets form a class, found by a 128-bit hash.
2. Each class gets a fast similarity sketch (Dahlgaard, Knudsen and Thorup,
   2017).  In the first rounds every shingle is thrown into a random bin and a
   bin keeps its smallest value; in as many later rounds all shingles go to one
   bin after another.  So every bin is filled, and after about n shingles' worth
   of work the agreement of two sketches is concentrated around the similarity.
3. Sketches are cut into bands.  Classes that share a band, directly or over others,
   are a family.
4. The complete sets of a family are compared in blocks: a task multiplies the
   incidence matrices of two blocks, which counts the shingles that each pair
   shares.  It reports one link for each class, to the smallest one reached, and
   never pairs, and no family is cut off.

A pair at the threshold shares no band with a probability below one in a
million at 0.85, and one in ten thousand at 0.8 (40 bands of 7 bins).

Defined results: a null text, or one without words, has an empty set and links
with nothing; a text with fewer words than a shingle has its whole sequence as
one; rows that repeat a document belong to its class.  A document without an id links
like any other, but gives no component its id, and its ``kept`` is null.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundbars.functions.components import connected_components
from fundbars.llm.arrays import Words, distinct, mix, text_chunks
from fundbars.llm.vector_duplicates import smallest_reachable
from fundbars.session import checkpoint_dir

BANDS = 40
BAND_BINS = 7
BINS = BANDS * BAND_BINS

#: Classes, and shingles in them, of a block whose sets are compared at once.
BLOCK_CLASSES = 512
BLOCK_SHINGLES = 500_000
#: Shingles that two blocks share, counted at once.
_COLUMNS = 4096
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, shingle_words: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; letters A-Z count as small."""
    words = Words(data, offsets, fold_case=True)
    runs = words.sequences(shingle_words)
    sets = []
    for low, high in zip(words.first[:-1], words.first[1:], strict=True):
        if high - low >= shingle_words:
            sets.append(distinct(runs[low : high - shingle_words + 1]))
        else:
            # One value for the whole sequence, unlike that of any full shingle.
            value = np.uint64(high - low)
            for word in words.hash[low:high]:
                value = mix(np.array([value ^ word]))[0]
            sets.append(np.array([value] if high > low else [], np.uint64))
    return sets


def similarity_sketches(sets: list[np.ndarray]) -> np.ndarray:
    """One row of ``BINS`` values per set; the rows of empty sets stay unfilled."""
    sketches = np.full((len(sets), BINS), _EMPTY, np.uint64)
    flat = sketches.ravel()
    items = np.concatenate(sets) if sets else np.empty(0, np.uint64)
    owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    seeds = np.arange(1, 2 * BINS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for turn in range(2 * BINS):
        if not len(items):
            break
        thrown = mix(items + seeds[turn])
        place = (thrown >> np.uint64(40)) % np.uint64(BINS) if turn < BINS else np.uint64(turn - BINS)
        # Values of an earlier turn are smaller, so a filled bin stays as it is.
        np.minimum.at(flat, owners * BINS + np.int64(place) if turn >= BINS else owners * BINS + place.astype(np.int64), (np.uint64(turn) << np.uint64(40)) | (thrown & np.uint64((1 << 40) - 1)))
        open_sets = np.zeros(len(sets), bool)
        rest = np.unique(owners) if turn else np.arange(len(sets))
        open_sets[rest] = (sketches[rest] == _EMPTY).any(axis=1)
        going = open_sets[owners]
        if not going.all():
            items, owners = items[going], owners[going]
    return sketches


def _band_hashes(sketches: np.ndarray) -> np.ndarray:
    bands = np.tile(np.arange(BANDS, dtype=np.uint64), (len(sketches), 1))
    for part in np.moveaxis(sketches.reshape(-1, BANDS, BAND_BINS), 2, 0):
        bands = mix(bands * np.uint64(0x9E3779B97F4A7C15) + part)
    return bands.view(np.int64)


def _set_id(shingles: np.ndarray) -> bytes | None:
    """A 128-bit hash of a set, null for the empty one."""
    if not len(shingles):
        return None
    return np.array([np.add.reduce(mix(shingles)), np.bitwise_xor.reduce(mix(~shingles))]).tobytes()


def _sketched(documents: DataFrame, shingle_words: int) -> DataFrame:
    """doc_id, row_key, n_shingles, set_id (null for an empty set) and bands of every document."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_chunks(batch.column(2)):
                sets = shingle_sets(data, offsets, shingle_words)
                sizes = np.array([len(s) for s in sets])
                names = [_set_id(s) for s in sets]
                bands = pa.FixedSizeListArray.from_arrays(pa.array(_band_hashes(similarity_sketches(sets)).ravel()), BANDS).cast(pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(sets)), batch.column(1).slice(row, len(sets)), pa.array(sizes, pa.int64()), pa.array(names, pa.binary()), bands], ["doc_id", "row_key", "n_shingles", "set_id", "bands"])

    return documents.select("doc_id", "row_key", "text").mapInArrow(sketch, "doc_id bigint, row_key bigint, n_shingles bigint, set_id binary, bands array<bigint>")


def _complete_sets(documents: DataFrame, shingle_words: int) -> DataFrame:
    """family, part, node and shingles of rows that come with their class's set_id and text.

    Rows whose text has another set go: their key is that of a different row by chance.
    """

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_chunks(batch.column(4)):
                sets = shingle_sets(data, offsets, shingle_words)
                names = batch.column(3).slice(row, len(sets)).to_pylist()
                kept = [i for i, (name, s) in enumerate(zip(names, sets, strict=True)) if _set_id(s) == name]
                about = [batch.column(i).take(pa.array([row + i for i in kept], pa.int64())) for i in (0, 1, 2)]
                yield pa.RecordBatch.from_arrays([*about, pa.array([sets[i].view(np.int64) for i in kept], pa.list_(pa.int64()))], ["family", "part", "node", "shingles"])

    return documents.select("family", "part", "node", "set_id", "text").mapInArrow(collect, "family bigint, part bigint, node bigint, shingles array<bigint>")


def shared_shingles(one: pa.ListArray, other: pa.ListArray) -> np.ndarray:
    """How many shingles each set of ``one`` shares with each of ``other``."""
    columns, rows = [], []
    for sets in (one, other):
        columns.append(sets.flatten().to_numpy())
        rows.append(np.repeat(np.arange(len(sets)), np.diff(sets.offsets.to_numpy())))
    names, places = np.unique(np.concatenate(columns), return_inverse=True)
    places = [places[: len(columns[0])], places[len(columns[0]) :]]
    there = [np.bincount(p, minlength=len(names)) > 0 for p in places]
    common = np.cumsum(there[0] & there[1]) - 1
    held = []
    for place, row, across in zip(places, rows, reversed(there), strict=True):
        place, row = common[place[across[place]]], row[across[place]]
        order = np.argsort(place, kind="stable")
        held.append((place[order], row[order]))
    shared = np.zeros((len(one), len(other)), np.float32)
    for low in range(0, int(common[-1]) + 1 if len(common) else 0, _COLUMNS):
        strips = []
        for (place, row), n in zip(held, shared.shape, strict=True):
            a, b = np.searchsorted(place, [low, low + _COLUMNS])
            strips.append(np.zeros((n, min(_COLUMNS, int(common[-1]) + 1 - low)), np.float32))
            strips[-1][row[a:b], place[a:b] - low] = 1
        shared += strips[0] @ strips[1].T
    return shared


def _compared(tiles: DataFrame, percent: int) -> DataFrame:
    """Links (node, least) that join all that belong together in each tile: rows of nodes, sets, nodes_2, sets_2."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                one, sets, other, other_sets = (batch.column(i)[k].values for i in range(4))
                both = shared_shingles(sets, other_sets)
                sizes = np.diff(sets.offsets.to_numpy())[:, None] + np.diff(other_sets.offsets.to_numpy())
                linked = 100 * both >= percent * (sizes - both)
                nodes, others = one.to_numpy(), other.to_numpy()
                least, other_least = smallest_reachable(linked, nodes, others)
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in ((nodes, others), (least, other_least))], ["node", "least"])

    return tiles.mapInArrow(compare, "node bigint, least bigint").where("node != least")


def link_near_duplicates(documents: DataFrame, percent: int = 80, shingle_words: int = 5, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and kept.

    ``component_id`` is the smallest document id that links lead to, the
    document's own included, and ``kept`` marks that document.
    """
    checkpoint_dir(documents.sparkSession)
    rows = documents.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    rows = rows.withColumn("row_key", F.xxhash64("doc_id", "text"))
    sketched = _sketched(rows, shingle_words).checkpoint()

    # A null is the smallest value in a struct, so rows without an id are put last.
    first = F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "row_key", "n_shingles", "bands"))
    grouped = sketched.where("set_id is not null").groupBy("set_id").agg(first.alias("least"))
    classes = grouped.select(F.monotonically_increasing_id().alias("node"), "set_id", F.col("least.doc_id").alias("least_id"), F.col("least.row_key").alias("row_key"), F.col("least.n_shingles").alias("size"), F.col("least.bands").alias("bands")).checkpoint()

    # Classes that share buckets, directly or over others, are a family.
    buckets = classes.select("node", F.explode("bands").alias("band"))
    shared = buckets.groupBy("band").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first < last")
    families = connected_components(buckets.join(shared, "band").select("first", "node")).withColumnRenamed("component", "family")
    candidates = families.join(classes.drop("bands"), "node")
    parts = F.ceil(F.greatest(F.count("*") / BLOCK_CLASSES, F.sum("size") / BLOCK_SHINGLES)).alias("parts")
    parts = candidates.groupBy("family").agg(parts).checkpoint()
    wanted = candidates.join(parts, "family").select("family", F.pmod(F.xxhash64("node"), "parts").alias("part"), "node", "set_id", "row_key")

    # A family's complete sets are compared block by block; equal rows have one key and count once.
    sets = _complete_sets(rows.join(wanted, "row_key").dropDuplicates(["node", "doc_id"]), shingle_words)
    blocks = sets.groupBy("family", "part").agg(F.collect_list("node").alias("nodes"), F.collect_list("shingles").alias("sets")).checkpoint()
    within = _compared(blocks.select("nodes", "sets", "nodes", "sets"), percent)
    large = blocks.join(parts.where("parts > 1"), "family")
    others = large.select("family", F.col("part").alias("other"), F.col("nodes").alias("nodes_2"), F.col("sets").alias("sets_2"))
    ahead = large.where("part + 1 < parts").withColumn("other", F.explode(F.sequence(F.col("part") + 1, F.col("parts") - 1)))
    between = _compared(ahead.join(others, ["family", "other"]).select("nodes", "sets", "nodes_2", "sets_2"), percent)
    found = connected_components(within.union(between))

    placed = classes.join(found, "node", "left").select("set_id", "least_id", F.coalesce("component", "node").alias("component"))
    least = placed.groupBy("component").agg(F.min("least_id").alias("component_id"))
    of_set = placed.join(least, "component").select("set_id", "component_id")
    result = sketched.join(of_set, "set_id", "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))
    return result.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))
