"""Packing documents into training sequences of fixed length (best-two-fit).

A document longer than a sequence is cut into full pieces and a rest.  A
sequence is filled greedily with the longest piece that still fits.  If a gap
remains, its smallest piece gives way to two waiting pieces that fill the
widened gap more tightly.  Pieces are dealt at random into groups of a few
thousand, each packed by itself: many tasks share the work, and a group wastes
less than one sequence at its end.

Defined results: a null or empty text is a document of one end id; an empty
table has no pieces; repeated rows are packed as often as they occur.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundbars.llm.tokens import library_encoder
from fundbars.session import checkpoint_dir

#: Pieces packed together, on average.
GROUP_PIECES = 4000
#: Bytes of text that a task encodes together; more would be a little faster, but take several times as much memory.
ENCODED_BYTES = 3_000_000


def pack_lengths(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Numbers of the pieces in each sequence; every length is from 1 to ``capacity``."""
    waiting: dict[int, list[int]] = defaultdict(list)
    for i, n in enumerate(lengths):
        waiting[n].append(i)
    # Bit n stands for waiting pieces of length n; in ``mirror`` that is bit capacity - n.
    there = sum(1 << n for n in waiting)
    mirror = sum(1 << capacity - n for n in waiting)

    def take(n: int) -> int:
        nonlocal there, mirror
        i = waiting[n].pop()
        if not waiting[n]:
            there ^= 1 << n
            mirror ^= 1 << capacity - n
        return i

    def tightest_pair(room: int, above: int) -> tuple[int, int] | None:
        """Two waiting lengths with the largest sum up to ``room``, if that is over ``above``."""
        for total in range(room, above, -1):
            pairs = there & (mirror >> capacity - total)
            while pairs:
                n = pairs.bit_length() - 1
                if 2 * n != total or len(waiting[n]) > 1:
                    return n, total - n
                pairs ^= 1 << n
        return None

    sequences = []
    while there:
        held: list[int] = []
        gap = capacity
        while fitting := there & ((2 << gap) - 1):
            n = fitting.bit_length() - 1
            held.append(take(n))
            gap -= n
        smallest = lengths[held[-1]]
        if gap and (pair := tightest_pair(gap + smallest, smallest)):
            out = held.pop()
            held += [take(n) for n in pair]
            waiting[smallest].append(out)
            there |= 1 << smallest
            mirror |= 1 << capacity - smallest
        sequences.append(held)
    return sequences


def cut_documents(documents: DataFrame, capacity: int, tokenizer: str, end_id: int = 0, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Pieces of at most ``capacity`` ids: doc_id, piece, start, length, ids_crc32."""
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = library_encoder(tokenizer)
        for batch in batches:
            rows = [
                (name, piece, low // 4, len(part := ids[low : low + 4 * capacity]) // 4, zlib.crc32(part))
                for name, ids in zip(batch.column(0).to_pylist(), (x + end for x in encode.each(batch.column(1), ENCODED_BYTES)), strict=True)
                for piece, low in enumerate(range(0, len(ids), 4 * capacity))
            ]
            columns = zip(*rows, strict=True) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()), strict=True)], ["doc_id", "piece", "start", "length", "ids_crc32"])

    rows = documents.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(cut, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint")


def pack_documents(documents: DataFrame, capacity: int, tokenizer: str, end_id: int = 0, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The pieces with ``sequence_id`` and ``offset``, their place in a sequence of ``capacity`` ids."""
    checkpoint_dir(documents.sparkSession)
    pieces = cut_documents(documents, capacity, tokenizer, end_id, doc_id, text).checkpoint()
    groups = max(1, round(pieces.count() / GROUP_PIECES))

    def pack(table: pa.Table) -> pa.Table:
        group, lengths = table.column("group")[0].as_py(), table.column("length").to_pylist()
        sequences = pack_lengths(lengths, capacity)
        order = [i for held in sequences for i in held]
        number = [(group << 32) + k for k, held in enumerate(sequences) for _ in held]
        offset = [int(x) for held in sequences for x in np.cumsum([0, *(lengths[i] for i in held[:-1])])]
        return table.take(order).drop_columns("group").append_column("sequence_id", pa.array(number, pa.int64())).append_column("offset", pa.array(offset, pa.int64()))

    # The pieces are stored, so their numbers, and with them the groups, don't change if a task runs again.
    dealt = pieces.withColumn("group", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))
    return dealt.groupBy("group").applyInArrow(pack, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint")
