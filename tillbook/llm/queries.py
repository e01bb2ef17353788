"""The operators of this package over the tables of a folder, with production parameters.

Each function takes (spark, folder) and returns the whole result for the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.decontamination import contained_items
from tillbook.llm.filter_audit import audit_filters
from tillbook.llm.language_id import identify_languages
from tillbook.llm.license_scan import find_licenses
from tillbook.llm.line_dedup import remove_repeated_lines
from tillbook.llm.lm_scoring import lm_scores
from tillbook.llm.near_duplicates import near_duplicate_groups
from tillbook.llm.packing import packed_documents
from tillbook.llm.parity_join import linked_documents
from tillbook.llm.token_counts import token_counts
from tillbook.llm.vector_search import nearest_vectors
from tillbook.llm.whitening import whiten


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def _tokenizer(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _held_out(parts: int) -> Column:
    """The fold of documents that models don't learn from; a document without an id is in neither."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(parts)) == 2


def repeated_lines_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Texts without later copies of runs of lines that have 50 words or more, and which lines went."""
    return remove_repeated_lines(read(spark, folder, "documents")).select("doc_id", "text", "removed")


def documents_packed(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    return packed_documents(read(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json", tokenizers))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold 80 % or more of a benchmark item's five-word shingles, with the item."""
    return contained_items(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def documents_lm_scored(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of each document, under a model learned from six sevenths of them."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    scores = lm_scores(documents, ~_held_out(7))
    return scores.select("doc_id", F.coalesce(_held_out(7), F.lit(False)).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose five-word shingles are the same to 85 %, and the one to keep of each."""
    return near_duplicate_groups(read(spark, folder, "documents"), percent=85)


def licenses_found(spark: SparkSession, folder: str) -> DataFrame:
    """Licence texts and notices in documents."""
    return find_licenses(read(spark, folder, "documents"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return nearest_vectors(read(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def languages_identified(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, by a model learned from labelled ones among three quarters of them."""
    documents = read(spark, folder, "documents").select("doc_id", "text", "lang")
    found = identify_languages(documents, ~_held_out(4))
    return found.select("doc_id", F.coalesce(_held_out(4), F.lit(False)).alias("held_out"), "lang_pred", "score")


def tokens_counted(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Subword tokens of each document, and whether they are more than 4096."""
    return token_counts(read(spark, folder, "documents"), _tokenizer("piece_bpe_32k.model", tokenizers))


def documents_linked(spark: SparkSession, folder: str) -> DataFrame:
    """Documents linked by five-word shingles that are the same to 80 %, by the smallest id of each linked group."""
    return linked_documents(read(spark, folder, "documents")).select("doc_id", "n_shingles", "component_id")


def embeddings_whitened(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings on their first 32 principal axes, scaled to unit variance."""
    return whiten(read(spark, folder, "embeddings"))


def filter_orders_audited(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove from each source, at each step of each order in which they can be applied."""
    return audit_filters(read(spark, folder, "documents"), read(spark, folder, "labels"))
