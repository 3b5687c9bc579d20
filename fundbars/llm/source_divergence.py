"""How the sources of a language differ in the words they use.

1. Every task counts the terms of its texts by language and source
   (:mod:`fundbars.llm.terms`), and Spark adds the counts up.
2. A language keeps the terms that stand in at least ``min_texts`` of its texts.
3. A term's share in a source, smoothed by ``prior`` more of each kept term, is a whole
   number of billionths, so all results are exact.
4. Two sources differ by the sum of the differences of their shares over all kept terms.
   Sources are taken in blocks, and terms in blocks too: a task compares two blocks of
   sources over one block of terms, in which terms that a source lacks have its least share.
5. A source is compared with its whole language term by term, to name what it overuses.

Defined results: a null text, language or source counts as the empty text; a source
without kept terms has the same share for each; a language that keeps no term has
differences of 0 between its sources.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundbars.functions.ordering import with_positions
from fundbars.llm.arrays import text_chunks
from fundbars.llm.terms import count_terms
from fundbars.session import checkpoint_dir

SHARE_UNIT = 1_000_000_000
#: Sources, and terms, that a task compares at once.
BLOCK_SOURCES = 64
BLOCK_TERMS = 4096


def term_counts(documents: DataFrame) -> DataFrame:
    """lang, source, term, n (how often) and texts (in how many) of rows of lang, source and text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_chunks(batch.column(2)):
                names = [batch.column(i).slice(row, len(offsets) - 1).dictionary_encode() for i in (0, 1)]
                codes = [x.indices.to_numpy() for x in names]
                width = len(names[1].dictionary)
                pairs, group = np.unique(codes[0].astype(np.int64) * width + codes[1], return_inverse=True)
                for groups, terms, counts, texts in count_terms(data, offsets, group):
                    pair = pairs[groups]
                    lang, source = (x.dictionary.take(pa.array(code)) for x, code in zip(names, (pair // width, pair % width), strict=True))
                    yield pa.RecordBatch.from_arrays([lang, source, terms, pa.array(counts), pa.array(texts)], ["lang", "source", "term", "n", "texts"])

    found = documents.select("lang", "source", "text").mapInArrow(count, "lang string, source string, term string, n bigint, texts bigint")
    return found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("texts").alias("texts"))


def _share(n: str, total: str, prior: int) -> Column:
    """The smoothed share of a term that stands ``n`` times in ``total``: whole billionths, plus one."""
    return F.expr(f"1 + cast({SHARE_UNIT} as decimal(10,0)) * (cast({n} as decimal(20,0)) + {prior}) div (cast({total} as decimal(20,0)) + {prior} * terms)")


def _differences(strips: DataFrame, sources: DataFrame, terms: DataFrame) -> DataFrame:
    """lang, a, b and value: the difference of every two sources of a language over all kept terms.

    ``strips`` has the shares of present terms (lang, source, block, part, place, share),
    ``sources`` the least share of each (lang, source, block, least), ``terms`` the number of
    kept terms in each part (lang, part, size).
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                row = {n: batch.column(n)[k] for n in batch.schema.names}
                sides = []
                both = [row["cells"], row["cells_2"]]
                places = [c.values.field("place").to_numpy() if c.is_valid else np.empty(0, np.int64) for c in both]
                present = np.unique(np.concatenate(places))
                for cells, place, names in zip(both, places, (row["sources"], row["sources_2"]), strict=True):
                    least = names.values.field("least").to_numpy()
                    share = np.repeat(least[:, None], len(present) + 1, axis=1)
                    if len(place):
                        number = {s: i for i, s in enumerate(names.values.field("source").to_pylist())}
                        of = [number[s] for s in cells.values.field("source").to_pylist()]
                        share[of, np.searchsorted(present, place)] = cells.values.field("share").to_numpy()
                    sides.append(share)
                # The last column stands for all terms that none of these sources has.
                weight = np.append(np.ones(len(present), np.int64), row["size"].as_py() - len(present))
                value = np.array([np.abs(line - sides[1]) @ weight for line in sides[0]])
                one, other = (row[c].values.field("source") for c in ("sources", "sources_2"))
                i, j = np.indices(value.shape).reshape(2, -1)
                about = [pa.array([row[c].as_py()] * len(i)) for c in ("lang", "same")]
                yield pa.RecordBatch.from_arrays([*about, one.take(pa.array(i)), other.take(pa.array(j)), pa.array(value.ravel())], ["lang", "same", "a", "b", "value"])

    named = sources.groupBy("lang", "block").agg(F.collect_list(F.struct("source", "least")).alias("sources"))
    cells = strips.groupBy("lang", "block", "part").agg(F.collect_list(F.struct("source", "place", "share")).alias("cells"))
    # Every block of sources with every part of its language's terms, then every two blocks.
    tiles = named.join(terms, "lang").join(cells, ["lang", "block", "part"], "left")
    others = tiles.select("lang", "part", *(F.col(c).alias(f"{c}_2") for c in ("block", "sources", "cells")))
    pairs = tiles.join(others, ["lang", "part"]).where("block <= block_2")
    pairs = pairs.select("lang", "size", "sources", "cells", "sources_2", "cells_2", F.expr("block = block_2").alias("same"))
    found = pairs.mapInArrow(compare, "lang string, same boolean, a string, b string, value bigint")
    # A block compared with itself has each pair in either order.
    found = found.where("not same or a < b")
    return found.groupBy("lang", F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.sum("value").alias("value"))


def source_divergence(documents: DataFrame, min_texts: int = 30, prior: int = 5, top: int = 50, lang: str = "lang", source: str = "source", text: str = "text", block_sources: int = BLOCK_SOURCES, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """lang, source, part, item, value and rank.

    Part ``pair`` ranks the other sources of the language by how much they differ, part
    ``term`` the ``top`` kept terms that the source uses more than its language does; ties
    go to the smaller item.  Values are billionths.
    """
    checkpoint_dir(documents.sparkSession)
    rows = documents.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((lang, "lang"), (source, "source"), (text, "text"))))
    counts = term_counts(rows).checkpoint()
    kept = counts.groupBy("lang", "term").agg(F.sum("texts").alias("texts"), F.sum("n").alias("all_n")).where(F.col("texts") >= min_texts).drop("texts")
    kept = with_positions(kept, ["lang", "term"], "place").withColumn("part", F.expr(f"place div {block_terms}")).checkpoint()
    of_lang = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("all_n").alias("all_total"))

    present = counts.drop("texts").join(kept, ["lang", "term"]).select("lang", "source", "term", "part", "place", "n", "all_n").checkpoint()
    totals = present.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = rows.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(of_lang, "lang", "left")
    groups = groups.fillna(0, ["total", "terms", "all_total"]).checkpoint()

    blocks = groups.groupBy("lang").agg(F.ceil(F.count("*") / block_sources).alias("blocks"))
    sources = groups.join(blocks, "lang").withColumn("block", F.pmod(F.xxhash64("source"), "blocks"))
    least = F.when(F.col("terms") > 0, _share("0", "total", prior)).otherwise(0)
    sources = sources.select("lang", "source", "block", "total", "terms", "all_total", least.alias("least"))
    shares = present.join(sources, ["lang", "source"]).withColumn("share", _share("n", "total", prior)).withColumn("all_share", _share("all_n", "all_total", prior))
    # A language without kept terms still has its pairs of sources.
    parts = of_lang.select("lang").join(kept.groupBy("lang", "part").agg(F.count("*").alias("size")), "lang")
    parts = parts.union(groups.where("terms = 0").select("lang", F.lit(0).cast("bigint"), F.lit(0).cast("bigint")).distinct())

    pairs = _differences(shares, sources, parts)
    pairs = pairs.select("lang", F.explode(F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")), F.struct(F.col("b").alias("source"), F.col("a").alias("item")))).alias("p"), "value")
    pairs = pairs.select("lang", "p.source", F.lit("pair").alias("part"), "p.item", "value")
    terms = shares.where("share > all_share").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("share") - F.col("all_share")).alias("value"))
    order = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    return pairs.select("*", order).union(terms.select("*", order).where(F.col("rank") <= top))
