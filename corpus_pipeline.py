"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder), with docs (doc_id, text, lang, source, n_chars) as the stage before it left
them, and returns the documents to go on with; the last one returns the places of their pieces in the sequences.
``run`` writes the result of each stage below the shared checkpoint folder and reads it again.
"""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.decontamination import contained_items
from tillbook.llm.language_id import learn, predict
from tillbook.llm.line_dedup import remove_repeated_lines
from tillbook.llm.near_duplicates import near_duplicate_groups
from tillbook.llm.packing import packed_documents
from tillbook.llm.queries import _tokenizer, read
from tillbook.session import new_run_dir

#: A text's language can't be told if it is no more likely than the next one by this much a word, as a logarithm.
LEAST_MARGIN = 0.5
#: Shorter texts hold too few words to doubt their language.
FEWEST_WORDS = 10


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str, wanted: Collection[str] | None = None) -> DataFrame:
    """Drop documents without a letter, in none or several of the known languages, or in one that isn't ``wanted``.

    Languages are learned from the documents' own labels.  If none has a label, all documents with a letter stay.
    """
    model = learn(docs)
    if not model["languages"]:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    short = F.size(F.split("text", r"[\x20\x09-\x0D]+", FEWEST_WORDS)) < FEWEST_WORDS
    clear = short | F.coalesce(F.col("margin") >= LEAST_MARGIN, F.lit(True))
    known = F.col("lang_pred").isin(list(model["languages"] if wanted is None else wanted))
    return predict(docs, model, *(c for c in docs.columns if c != "doc_id")).where(known & clear).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut later copies of runs of lines with 50 words or more; a document with nothing left goes."""
    cut = remove_repeated_lines(docs)
    left = F.col("removed").isNull() | F.col("text").rlike(r"[^\x20\x09-\x0D]")
    return cut.where(left).withColumn("n_chars", F.when(F.col("removed").isNull(), F.col("n_chars")).otherwise(
        F.length("text"))).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group that is the same to 80 %, the one with the smallest doc_id.

    Rows are told apart by numbers in a written table, so copies go whether they share an id or have none.
    """
    path = f"{new_run_dir(spark, 'numbered')}/documents"
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path)
    groups = near_duplicate_groups(rows.select(F.col("_row").alias("doc_id"), "text")).select(
        F.col("doc_id").alias("_row"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row"))
    kept = groups.join(rows.select("_row", "doc_id"), "_row").groupBy("component_id").agg(first.alias("first"))
    return rows.join(kept.select("first._row"), "_row", "left_semi").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item.

    Texts decide, not ids: a document without an id goes like any other, and one that shares its id with a leak stays.
    """
    texts = docs.select(F.xxhash64("text").alias("text_key"), "text")
    leaks = contained_items(texts, read(spark, folder, "benchmark"), key="text_key").select("text_key").distinct()
    return docs.join(leaks, F.xxhash64(docs["text"]) == leaks["text_key"], "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise what is left and place it in sequences of 2048 tokens."""
    return packed_documents(docs, _tokenizer("byte_bpe_50k.json", None))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs, results = read(spark, folder, "documents"), new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{results}/{name}")
        docs = spark.read.parquet(f"{results}/{name}")
    return docs
