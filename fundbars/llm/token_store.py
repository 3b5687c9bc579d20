"""Token ids of a corpus in fixed-width bit packing.

Every id takes the fewest bits that hold the vocabulary (16 for 50,257 ids).
The store is a Parquet folder of blocks, written and committed by Spark, so it
may lie in any store that Spark reaches.  A block holds whole documents:

``shard, first``   the shard, and the position in it of the block's first id
``bits, packed``   the width, and the ids, lowest bit first, without gaps
``doc_ids, lengths``  the documents in the block and their numbers of ids

Shards follow one another in the order of their numbers, and documents in
ascending id (nulls first, repeated ids by a hash of their text).  As all ids
have one width, the place of any id follows from ``first``: a reader unpacks
any stretch with numpy, and Parquet's statistics on ``first`` skip the rest.

Defined results: a null or empty text is stored as its end id alone; an empty
table gives an empty store.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundbars.llm.tokens import library_encoder

#: Ids after which a block is closed; a longer document has a block of its own.
BLOCK_IDS = 1 << 17

_BLOCKS = pa.schema(
    [("shard", pa.int32()), ("first", pa.int64()), ("n_ids", pa.int64()), ("bits", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("packed", pa.binary())]
)
_BLOCK_DDL = "shard int, first bigint, n_ids bigint, bits int, doc_ids array<bigint>, lengths array<bigint>, packed binary"


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Unsigned ids below 2**bits, each in ``bits`` bits."""
    whole = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    if bits % 8 == 0:  # the same result without touching single bits
        if whole[:, bits // 8 :].any():
            raise ValueError(f"an id needs more than {bits} bits")
        return whole[:, : bits // 8].tobytes()
    single = np.unpackbits(whole, axis=1, bitorder="little")
    if single[:, bits:].any():
        raise ValueError(f"an id needs more than {bits} bits")
    return np.packbits(single[:, :bits], bitorder="little").tobytes()


def unpack(packed: bytes, bits: int, start: int, count: int) -> np.ndarray:
    """``count`` ids from position ``start`` on; only their bytes are touched."""
    low = start * bits
    part = np.frombuffer(packed, np.uint8)[low // 8 : -(-(low + count * bits) // 8)]
    if bits % 8 == 0:
        whole = np.zeros((count, 4), np.uint8)
        whole[:, : bits // 8] = part.reshape(count, bits // 8)
        return whole.view("<u4").ravel()
    single = np.zeros((count, 32), np.uint8)
    single[:, :bits] = np.unpackbits(part, bitorder="little")[low % 8 : low % 8 + count * bits].reshape(count, bits)
    return np.packbits(single, axis=1, bitorder="little").view("<u4").ravel()


def write_tokens(documents: DataFrame, path: str, tokenizer: str, vocabulary: int, end_id: int = 0, doc_id: str = "doc_id", text: str = "text") -> None:
    """Encode whole texts, each followed by ``end_id``, into a new store at ``path``.

    ``tokenizer`` is the path of a ``tokenizers`` file on every machine and
    ``vocabulary`` its number of ids.  Texts are dealt out by ranges of
    document id, so each task writes one shard.
    """
    bits = max(1, (vocabulary - 1).bit_length())
    end = np.array([end_id], "<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, shard, first = library_encoder(tokenizer), TaskContext.get().partitionId(), 0
        names: list[int | None] = []
        held: list[bytes] = []
        size = 0

        def block() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(held), "<u4")
            return pa.RecordBatch.from_pylist([{"shard": shard, "first": first, "n_ids": len(ids), "bits": bits, "doc_ids": names, "lengths": [len(x) // 4 for x in held], "packed": pack(ids, bits)}], _BLOCKS)

        for batch in batches:
            for name, ids in zip(batch.column(0).to_pylist(), encode.each(batch.column(1)), strict=True):
                names.append(name)
                held.append(ids + end)
                size += len(held[-1])
                if size >= 4 * BLOCK_IDS:
                    yield block()
                    first, names, held, size = first + size // 4, [], [], 0
        if held:
            yield block()

    rows = documents.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"), F.xxhash64(text).alias("tie"))
    ordered = rows.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").select("doc_id", "text")
    ordered.mapInArrow(write, _BLOCK_DDL).write.parquet(path)


def read_blocks(spark: SparkSession, path: str) -> DataFrame:
    """The blocks, with ``start``: the position of a block's first id in the whole corpus."""
    blocks = spark.read.schema(_BLOCK_DDL).parquet(path)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = blocks.groupBy("shard").agg(F.sum("n_ids").alias("n")).select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    # One small row for each task that wrote.
    return blocks.join(F.broadcast(shards), "shard").withColumn("start", F.col("base") + F.col("first")).drop("base")


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Each document's place, number of ids and checksum, from the ids in the store."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                lengths = np.array(row["lengths"], np.int64)
                ends = np.cumsum(lengths)
                ids = unpack(row["packed"], row["bits"], 0, row["n_ids"])
                sums = [zlib.crc32(ids[end - n : end].tobytes()) for n, end in zip(lengths, ends, strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + ends - lengths), pa.array(lengths), pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    blocks = read_blocks(spark, path).select("start", "n_ids", "bits", "doc_ids", "lengths", "packed")
    return blocks.mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def read_ids(spark: SparkSession, path: str, start: int, count: int) -> np.ndarray:
    """Ids ``start`` to ``start + count`` of the corpus, from the blocks that hold them."""
    blocks = read_blocks(spark, path).where((F.col("start") < start + count) & (F.col("start") + F.col("n_ids") > start))
    parts = []
    for row in blocks.select("start", "n_ids", "bits", "packed").orderBy("start").collect():
        low, high = max(start, row.start), min(start + count, row.start + row.n_ids)
        parts.append(unpack(bytes(row.packed), row.bits, low - row.start, high - low))
    return np.concatenate(parts) if parts else np.empty(0, "<u4")
