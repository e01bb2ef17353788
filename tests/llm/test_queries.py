"""Folds, limits and query rows of the jobs over whole tables; all texts and vectors are made up for the tests."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest

from tillbook.llm import chat_format, queries, vector_search

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def folder(spark, tmp_path):
    """Writes documents (doc_id, text, lang) to a folder of tables."""

    def write(rows):
        table = spark.createDataFrame([(i, text, lang, "s", len(text or "")) for i, text, lang in rows], DOCUMENTS)
        table.write.parquet(str(tmp_path / "documents.parquet"))
        return str(tmp_path)

    return write


def fold(i, parts):
    return zlib.crc32(str(i).encode()) % parts == 2


def grown(first_id, letter, more):
    """A text of 100 five-word shingles, and the same with more of them: 100 / (100 + more) are shared."""
    words = [f"{letter}{k}" for k in range(104 + more)]
    return [(first_id, " ".join(words[:104]), None), (first_id + 1, " ".join(words), None)]


def test_links_start_at_85_and_80_percent(spark, folder):
    path = folder(grown(10, "a", 17) + grown(20, "b", 18) + grown(30, "c", 25) + grown(40, "d", 26))
    near = {r["doc_id"]: (r["component_id"], r["kept"]) for r in queries.near_duplicates(spark, path).collect()}
    assert near == {10: (10, True), 11: (10, False), **{i: (i, True) for i in (20, 21, 30, 31, 40, 41)}}
    linked = {r["doc_id"]: r["component_id"] for r in queries.documents_linked(spark, path).collect()}
    assert linked == {10: 10, 11: 10, 20: 20, 21: 20, 30: 30, 31: 30, 40: 40, 41: 41}


def test_models_do_not_learn_from_held_out_documents(spark, folder):
    # Each document has one word of its own, so a word is known only if its document was learned from.
    path = folder([(i, f"common own{i}", "aa" if i % 2 else "bb") for i in range(60)] + [(99, None, "aa")])
    scores = {r["doc_id"]: r for r in queries.documents_lm_scored(spark, path).collect()}
    assert {i: r["held_out"] for i, r in scores.items()} == {i: fold(i, 7) for i in [*range(60), 99]}
    assert {i: r["n_known"] for i, r in scores.items()} == {**{i: 3 - fold(i, 7) for i in range(60)}, 99: 1}
    assert {r["train_tokens"] for r in scores.values()} == {sum(3 for i in range(60) if not fold(i, 7)) + (not fold(99, 7))}
    languages = {r["doc_id"]: r for r in queries.languages_identified(spark, path).collect()}
    assert {i: r["held_out"] for i, r in languages.items()} == {i: fold(i, 4) for i in [*range(60), 99]}
    assert languages[99]["lang_pred"] == "und"


def test_a_language_seen_in_held_out_documents_only_is_never_predicted(spark, folder):
    path = folder([(i, "tak nie tak" if fold(i, 4) else "yes no yes", "pl" if fold(i, 4) else "en") for i in range(40)])
    assert {r["lang_pred"] for r in queries.languages_identified(spark, path).collect()} == {"en"}


def test_every_hundredth_vector_is_searched_for(spark, tmp_path):
    vectors = np.random.RandomState(1).standard_normal((301, 8))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(str(tmp_path / "embeddings.parquet"))
    got = queries.nearest_embeddings(spark, str(tmp_path)).collect()
    assert sorted((r["query_id"], r["rank"]) for r in got) == [(q, k) for q in (0, 100, 200, 300) for k in range(1, 11)]


@pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="needs the tokenizers' folder")
def test_documents_of_more_than_4096_tokens_are_over_the_limit(spark, folder):
    path = folder([(n, "a " * n + "b", None) for n in range(4090, 4100)])
    got = queries.tokens_counted(spark, path).collect()
    assert all(r["over_limit"] == (r["n_tokens"] > 4096) for r in got)
    assert {r["over_limit"] for r in got} == {True, False} and {4096, 4097} <= {r["n_tokens"] for r in got}


def test_columns_with_clashing_names_and_empty_tables(spark):
    rng = random.Random(3)
    vectors = spark.createDataFrame([(i, [rng.random() for _ in range(4)], i, "x", -1.0) for i in range(20)],
                                    "vec_id long, embedding array<float>, query_id long, rank string, score double")
    found = vector_search.nearest_vectors(vectors, vectors["vec_id"] == 3, k=2).collect()
    assert [(r["query_id"], r["rank"]) for r in sorted(found, key=lambda r: r["rank"])] == [(3, 1), (3, 2)]
    chats = spark.createDataFrame([(1, 0, "user", "hi", 5, "t"), (1, 1, "assistant", "ho", 6, "s")],
                                  "conv_id long, turn long, role string, text string, turns int, segments string")
    digests = chat_format.conversation_digests(chat_format.format_conversations(chats)).collect()
    assert [(r["conv_id"], r["n_turns"], r["loss_chars"]) for r in digests] == [(1, 2, 2)]
    assert chat_format.conversation_digests(chat_format.format_conversations(chats.limit(0))).count() == 0
