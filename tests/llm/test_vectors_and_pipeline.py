"""Vector search against brute force, and the corpus pipeline from end to end."""

from __future__ import annotations

import random

import numpy as np
from ledger_tables import ODD
from pyspark.sql import functions as F

import corpus_pipeline
from tillbook.llm import vector_search


def test_nearest_vectors_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "VECTORS_PER_BLOCK", 150)
    monkeypatch.setattr(vector_search, "QUERIES_PER_BLOCK", 10)
    r = np.random.RandomState(2)
    vectors = r.standard_normal((500, 24)).astype(np.float32)
    vectors[100:160] = vectors[40]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (920, [0.0] * 24), (940, [float("nan")] * 24), (960, [None] * 24), (980, [1.0, 2.0]), (None, rows[0][1]), rows[20]]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got: dict = {}
    for x in vector_search.nearest_vectors(df, F.col("vec_id") % 20 == 0, k=5).orderBy("query_id", "rank").collect():
        got.setdefault(x["query_id"], []).append((x["vec_id"], x["score"]))
    exact = vectors.astype(float)
    assert sorted(got) == list(range(0, 500, 20))
    for q, found in got.items():
        distance = np.sqrt(((exact - exact[q]) ** 2).sum(axis=1))
        best = [i for i in np.lexsort((np.arange(500), distance)) if i != q][:5]
        assert found == [(i, distance[i]) for i in best]
    assert vector_search.nearest_vectors(df.limit(0), F.lit(True)).count() == 0


def test_pipeline_packs_what_is_left(spark):
    placed = corpus_pipeline.run(spark, str(ODD))
    documents = spark.read.parquet(str(ODD / "documents.parquet"))
    kept = placed.select("doc_id").distinct()
    assert 0.7 * documents.count() < kept.count() < documents.count()
    assert kept.join(documents.where("text is null"), "doc_id").count() == 0


def test_leaks_go_whatever_their_ids_are(spark, tmp_path):
    item = "which of these nine made up words ends the only question of this small test"
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    filler = " ".join(f"w{i}" for i in range(300))
    docs = spark.createDataFrame([(1, f"{filler} {item} {filler}", "a"), (1, filler, "b"), (None, f"{item} {filler}", "c"),
                                  (None, None, "d"), (2, "", "e")], "doc_id long, text string, text_key string")
    left = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert left.columns == docs.columns
    assert sorted(r["text_key"] for r in left.collect()) == ["b", "d", "e"]


def test_one_row_of_each_group_stays_whatever_the_ids_are(spark):
    one, two, three = (" ".join(f"{c}{i}" for i in range(100)) for c in "abc")  # made-up texts
    rows = [(None, one, "a"), (None, one, "a"), (7, two, "b"), (7, two, "b"), (5, f"{two} more", "B"), (5, three, "c"),
            (9, f"{three} more", "C"), (None, f"{three} else", "C"), (None, None, "d"), (None, None, "d"), (5, "", "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, name string")
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert left.columns == docs.columns
    assert sorted(r["name"] for r in left.collect()) == ["B", "a", "c", "d", "d", "e"]


def made_up_documents(spark, lang):
    """Texts in two made-up languages, one in a third, one without letters, and an empty and a missing one."""
    r = random.Random(8)
    syllables = {"aa": "ka ki ko ku ta ti to tu".split(), "bb": "shr zhen vlo grik plo mrun dwe".split(), "cc": "öü ßä yq xw jj qk".split()}
    rows = [(i, "".join(r.choice(syllables[x]) + r.choice(["", "", " "]) for _ in range(120)), x if lang else None)
            for i, x in enumerate(["aa"] * 30 + ["bb"] * 30)]
    rows += [(100, " ".join(r.choice(["aa", "bb"]) for _ in range(5)), None), (101, "12 34 !", None), (102, "", None), (103, None, None)]
    return spark.createDataFrame([(*x, "s", 1) for x in rows], "doc_id long, text string, lang string, source string, n_chars long")


def test_languages_that_are_not_wanted_go(spark):
    docs = made_up_documents(spark, lang=True)
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [*range(60), 100]
    few = corpus_pipeline.keep_known_languages(spark, docs, "", wanted=["aa"]).where("doc_id < 100")
    assert sorted(r["doc_id"] for r in few.collect()) == [*range(30)]
    mixed = docs.where("doc_id < 60").groupBy((F.col("doc_id") % 30).alias("doc_id")).agg(
        F.array_join(F.collect_list("text"), " ").alias("text"), F.lit(None).cast("string").alias("lang"), F.lit("s").alias("source"),
        F.lit(1).cast("long").alias("n_chars")).withColumn("doc_id", F.col("doc_id") + 1000)
    kept = corpus_pipeline.keep_known_languages(spark, docs.unionByName(mixed), "").where("doc_id >= 1000")
    assert kept.count() < 15


def test_documents_without_labels_stay(spark):
    docs = made_up_documents(spark, lang=False)
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert sorted(r["doc_id"] for r in kept.collect()) == [*range(60), 100]
    assert corpus_pipeline.keep_known_languages(spark, docs.limit(0), "").count() == 0


def test_pipeline_on_an_empty_table(spark, tmp_path):
    made_up_documents(spark, lang=True).limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
