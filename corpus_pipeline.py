"""Cleaning a document table for training: language, near copies, repeated passages, packing.

``run(spark, folder)`` takes the ``documents`` table of a folder through all stages.
Each stage is a function of (spark, docs, folder); its result is written as Parquet
and read again as the next stage's ``docs``.  All stages but the last return the
columns of ``documents``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundbars.llm import language_id, near_duplicates, packing, repeated_passages
from fundbars.session import checkpoint_dir

SEQUENCE_IDS = 2048


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops null texts and those without a letter, and labels documents that have no language.

    Languages are learned from the labelled documents; without any, labels stay null.
    """
    known = language_id.learn_languages(docs)
    if not known.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_id.identify_languages(docs, known).where(F.col("lang_pred") != language_id.UNDETERMINED)
    columns = {"lang": F.coalesce("row.lang", "lang_pred")}
    return found.select(*(columns.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies.

    Equal rows count as one; documents without an id stay.
    """
    found = near_duplicates.link_near_duplicates(docs)
    gone = found.groupBy("doc_id").agg(F.max("kept").alias("kept")).where("not kept").select("doc_id")
    left = docs.join(gone, "doc_id", "left_anti").select("doc_id", F.xxhash64("text").alias("hash"), F.struct(*docs.columns).alias("row"))
    return left.dropDuplicates(["doc_id", "hash"]).select("row.*")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts passages of 50 words that stand elsewhere too; documents left without words go."""
    cut = repeated_passages.remove_repeated_passages(docs).where("n_words = 0 or n_removed < n_words")
    text = F.when(F.col("n_removed") == 0, F.col("row.text")).otherwise(F.col("kept"))
    whole = cut.select("row.*", text.alias("_left"))
    columns = {"text": F.col("_left"), "n_chars": F.char_length("_left").cast(docs.schema["n_chars"].dataType)}
    return whole.select(*(columns.get(c, F.col(f"`{c}`")).alias(c) for c in docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every document, or piece of a long one, in training sequences."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(docs, SEQUENCE_IDS, tokenizer)


STAGES = [
    ("language", keep_known_languages),
    ("near_copies", keep_one_of_near_copies),
    ("repeated_passages", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; the stages' tables stay in the shared checkpoint folder."""
    base = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4()}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{base}/{name}")
        docs = spark.read.parquet(f"{base}/{name}")
    return docs
