"""The corpus operators applied to the tables of a folder, with production settings.

Each function takes a session and a folder that holds Parquet tables
(``documents``, ``pages``, ``embeddings``) and returns the whole result.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundbars.llm import language_id, main_text, near_duplicates, packing, pair_index_bpe, repeated_passages, source_divergence, suffix_tree, token_store, url_filter, vector_duplicates, vector_search, whitening
from fundbars.session import checkpoint_dir

#: Ids of the byte-level and of the lower-casing word vocabulary.
BYTE_VOCABULARY = 50257
SEQUENCE_IDS = 2048

URL_RULES = [
    url_filter.Rule("allow", "com", "/"),
    url_filter.Rule("block", "example.com", "/en/"),
    url_filter.Rule("allow", "www.example.com", "/en/"),
    url_filter.Rule("block", "net", "/es/"),
    url_filter.Rule("block", "net", "/fr/"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the two thirds that aren't held out."""
    documents = _table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    known = language_id.learn_languages(documents.where(~held_out))
    found = language_id.identify_languages(documents.select("doc_id", "text"), known)
    return found.select("row.doc_id", "lang_pred", "score").withColumn("held_out", held_out).select("doc_id", "held_out", "lang_pred", "score")


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents as packed token ids and reads each one's place and checksum back."""
    path = f"{checkpoint_dir(spark)}/tokens-{uuid.uuid4()}"
    token_store.write_tokens(_table(spark, folder, "documents"), path, _tokenizer("byte_bpe_50k.json"), BYTE_VOCABULARY)
    return token_store.read_documents(spark, path)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents linked by 85 per cent of their three-word shingles."""
    return near_duplicates.link_near_duplicates(_table(spark, folder, "documents"), percent=85, shingle_words=3)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed or blocked."""
    found = url_filter.judge_urls(_table(spark, folder, "pages").select("page_id", "url"), URL_RULES)
    return found.select("row.page_id", "host", "path", "rule", "verdict")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in training sequences of 2048 ids."""
    return packing.pack_documents(_table(spark, folder, "documents"), SEQUENCE_IDS, _tokenizer("word_bpe_49k.json"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return vector_search.nearest_neighbours(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Vectors linked by a cosine of 0.9 or more."""
    return vector_duplicates.link_vectors(_table(spark, folder, "embeddings"), threshold=0.9)


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is left without passages of 35 words that occur twice."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    left = repeated_passages.remove_repeated_passages(documents, window=35)
    return left.select("row.doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def encoded_and_decoded(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the text they decode to."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    found = pair_index_bpe.encode_documents(documents, _tokenizer("byte_bpe_50k.json"), decode=True)
    n_tokens = (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens")
    return found.select("row.doc_id", n_tokens, F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    found = main_text.extract_main_text(_table(spark, folder, "pages"))
    return found.select("row.page_id", "row.url", "text", F.char_length("text").cast("bigint").alias("n_chars"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How probable each document's text is to a model of the four fifths that aren't held out."""
    documents = _table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    found = suffix_tree.score_documents(documents, ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 16 strongest components of every embedding, uncorrelated and of unit variance."""
    return whitening.whiten_vectors(_table(spark, folder, "embeddings"), components=16)


def diverging_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How the sources of each language differ, and which of its terms each source overuses."""
    return source_divergence.source_divergence(_table(spark, folder, "documents"), min_texts=30, prior=5, top=50)
