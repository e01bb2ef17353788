"""Parity-sketch links, whitening and the filter audit against plain versions.  All texts here are made up."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest
from ledger_tables import ODD
from pyspark.sql import functions as F

from tillbook.llm import filter_audit, parity_join, queries, whitening

DOCS = "doc_id long, text string, source string, size int, band int, cell string, component string, part string"


def table(spark, rows, source=None):
    """Documents with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, source(k) if source else "s", 1, 2, "x", None, "p") for k, (i, t) in enumerate(rows)], DOCS)


def run_set(text, width=5):
    w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
    return {tuple(w[i:i + width]) for i in range(max(1, len(w) - width + 1))} if w else set()


def linked_plainly(texts, percent):
    """(id, set size, smallest id reachable) of each row, from all pairs."""
    sets = [run_set(t) for _, t in texts]
    group = list(range(len(texts)))
    for i, j in itertools.combinations(range(len(texts)), 2):
        if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
            group = [group[i] if g == group[j] else g for g in group]
    least = {}
    for g, (i, _) in zip(group, texts):
        if i is not None:
            least[g] = min(i, least.get(g, i))
    return sorted((str(i), len(s), str(least.get(g))) for g, (i, _), s in zip(group, texts, sets))


def varied(r, words, changes):
    words = list(words)
    for _ in range(changes):
        at = r.randrange(len(words) + 1)
        words[at:at + r.choice([0, 1])] = [f"new{r.randrange(10 ** 6)}"] if r.random() < 0.6 else []
    return " ".join(words)


@pytest.mark.parametrize("percent", [80, 60])
def test_links_equal_all_pairs(spark, monkeypatch, percent):
    monkeypatch.setattr(parity_join, "RUNS_PER_BLOCK", 900)  # so that groups are dealt out in blocks
    r = random.Random(percent)
    passage = [f"common{i}" for i in range(60)]
    texts = []
    for family in range(30):
        own = [f"f{family}w{i}" for i in range(r.choice([3, 6, 9, 20, 60, 130, 300]))]
        texts += [varied(r, own + (passage if family % 2 else []), r.choice([0, 1, 1, 2, 4, 8])) for _ in range(r.choice([1, 3, 9]))]
    rows = [(i, t) for i, t in enumerate(texts)]
    rows += [(900, None), (901, ""), (902, " \n\t"), (903, "one"), (904, "ONE"), (3, "same id, other text"), (3, texts[3]),
             (None, texts[5]), (None, texts[5].upper()), (None, "no id at all here"), (None, "no id at all here")]
    got = parity_join.linked_documents(table(spark, rows), percent).collect()
    assert sorted((str(x["doc_id"]), x["n_shingles"], str(x["component_id"])) for x in got) == linked_plainly(rows, percent)


def test_links_of_documents_use_four_fifths_and_five_words(spark):
    rows = [(r["doc_id"], r["text"]) for r in spark.read.parquet(str(ODD / "documents.parquet")).select("doc_id", "text").collect()]
    got = queries.documents_linked(spark, str(ODD)).collect()
    assert sorted((str(x["doc_id"]), x["n_shingles"], str(x["component_id"])) for x in got) == linked_plainly(rows, 80)
    assert parity_join.linked_documents(table(spark, [])).count() == 0


def test_alike_sets_share_a_segment_that_neither_leaves_out():
    r = np.random.RandomState(4)
    for _ in range(300):
        size = r.randint(4, 400)
        common = r.randint(0, 2 ** 62, size).astype(np.uint64)
        left, right = r.randint(0, size // 8 + 1, 2)
        a, b = (np.unique(np.concatenate([common, r.randint(0, 2 ** 62, n).astype(np.uint64)])) for n in (left, right))
        if 100 * len(np.intersect1d(a, b)) < 80 * len(np.union1d(a, b)) or len(a) == len(b) == size:
            continue
        given = [{band: (spare, set(keys.tolist())) for band, spare, keys in parity_join.segments(x, 80)} for x in (a, b)]
        assert any(len(given[0][band][1] & given[1][band][1]) > max(given[0][band][0], given[1][band][0])
                   for band in given[0].keys() & given[1].keys())


def test_rank_one_updates_keep_the_spectrum():
    r = np.random.RandomState(1)
    for scale in (1.0, 1e-7, 1e6):
        rows = scale * r.standard_normal((40, 12))
        rows[10:20] = rows[9]  # repeated vectors
        rows[:, 5] = 0  # a dimension that never varies
        values, basis = np.zeros(12), np.eye(12)
        for row in rows:
            values, basis = whitening.add_rank_one(values, basis, row)
        assert np.allclose(basis.T @ basis, np.eye(12), atol=1e-12)
        assert np.allclose(basis * values @ basis.T, rows.T @ rows, atol=1e-12 * np.abs(rows.T @ rows).max())


def test_whitened_vectors_equal_a_plain_decomposition(spark):
    r = np.random.RandomState(3)
    turn = np.linalg.qr(r.standard_normal((10, 10)))[0]
    vectors = (r.standard_normal((400, 10)) * np.geomspace(8, 0.5, 10) @ turn + 3).astype(np.float32)
    vectors[50:90] = vectors[7]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(500, None, ""), (501, [float("nan")] * 10, ""), (502, [None] * 10, ""), (503, [1.0] * 4, ""), (504, [], ""),
           (505, [float("inf")] * 10, ""), (None, rows[0][1], ""), rows[1]]
    schema = "vec_id long, embedding array<float>, component string"
    got = whitening.whiten(spark.createDataFrame(rows + odd, schema).repartition(40), components=6).toPandas()
    used = np.vstack([vectors, vectors[:2]]).astype(float)
    x = np.floor(64 * used).astype(int) + 1_000_000
    values, axes = np.linalg.eigh(np.cov((x - x.mean(axis=0)).T, bias=True))
    assert len(got) == 402 * 6 and set(got["n"]) == {402}
    assert got["identity_error"].nunique() == 1 and got["identity_error"][0] < 1e-9
    for k in range(6):
        own = got[(got["component"] == k + 1) & got["vec_id"].notna()].drop_duplicates("vec_id").sort_values("vec_id")
        want = (x[:400] - x.mean(axis=0)) @ axes[:, -1 - k] / np.sqrt(values[-1 - k])
        assert np.allclose(own["whitened"] * np.sign(own["whitened"].iloc[0] * want[0]), want, atol=1e-7)
        assert np.allclose(own["explained"], values[-1 - k] / values.sum(), rtol=1e-9)
        assert own["deviation"].tolist() == ((402 * x[:400] - x.sum(axis=0)) ** 2).sum(axis=1).tolist()


def test_whitening_small_tables(spark):
    schema = "vec_id long, embedding array<double>"
    assert whitening.whiten(spark.createDataFrame([], schema)).count() == 0
    assert whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)).count() == 0  # no variance
    line = whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [3.0, 6.0])], schema)).collect()
    assert sorted(abs(round(r["whitened"], 9)) for r in line) == [1, 1]
    assert {r["explained"] for r in line} == {1.0}


def fails(text, earlier):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search("[#$%&*|]", text)), "E": earlier}


def audited_plainly(docs, labels):
    """Every order applied to every document, one after the other.  docs: (id, text, part)."""
    failed = []
    for i, text, part in docs:
        text = text or ""
        earlier = i is not None and any(j is not None and j < i and (t or "") == text for j, t, _ in docs)
        failed.append((i, part or "", fails(text, earlier)))
    out, shapley = {}, Counter()
    parts = {p for _, p, _ in failed}
    for order in map("".join, itertools.permutations("ABCDE")):
        left, gone = failed, []
        for step, letter in enumerate(order, 1):
            lost = [d for d in left if d[2][letter]]
            left = [d for d in left if not d[2][letter]]
            for p in parts:
                mine = [d for d in lost if d[1] == p]
                shapley[p, letter] += len(mine)
                out[p, order, step] = (
                    sum(d[1] == p for d in left), len(mine), sum(d[1] == p and d[2][letter] for d in gone),
                    sum(d[1] == p and d[2][letter] and sum(d[2].values()) == 1 for d in failed),
                    sum(labels.get(d[0], (0, 0))[0] for d in mine), sum(labels.get(d[0], (0, 0))[1] for d in mine))
            gone = gone + lost
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def as_dict(df):
    return {(r["part"], r["filter_order"], r["step"]): (r["kept"], r["removed"], r["redundant"], r["unique_fails"], r["good_lost"],
                                                        r["toxic_lost"], r["shapley"]) for r in df.collect()}


def test_filter_orders_equal_plain_runs(spark):
    r = random.Random(5)
    pool = [" ".join(r.choice(["a", "B", "word", "Word", "x|y", "é", "CAPS", *(f"w{i}" for i in range(60))]) for _ in range(n))
            for n in (0, 3, 49, 50, 51, 80, 120, 300)] + [None, "", "   ", "#"]
    docs = [(r.randrange(60) if r.random() < 0.9 else None, r.choice(pool), r.choice(["a", "b", None, ""])) for _ in range(150)]
    marks = {i: (r.randint(0, 1), r.randint(0, 1)) for i in range(0, 60, 2)}
    labels = spark.createDataFrame([(i, *m, "x") for i, m in marks.items()] + [(None, 1, 1, "x")],
                                   "doc_id long, quality int, toxic int, mask string")
    texts = table(spark, [(i, t) for i, t, _ in docs], source=lambda k: docs[k][2])
    assert as_dict(filter_audit.audit_filters(texts, labels)) == audited_plainly(docs, marks)
    assert filter_audit.audit_filters(texts.limit(0), labels).count() == 0


def test_filter_orders_of_documents(spark):
    docs = [(r["doc_id"], r["text"], r["source"]) for r in spark.read.parquet(str(ODD / "documents.parquet")).collect()]
    marks = {r["doc_id"]: (int(r["quality"] == 1), int(r["toxic"] == 1)) for r in spark.read.parquet(str(ODD / "labels.parquet")).collect()}
    got = as_dict(queries.filter_orders_audited(spark, str(ODD)).where(F.col("filter_order").isin("ABCDE", "EDCBA", "CAEBD")))
    want = audited_plainly(docs, marks)
    assert got == {k: v for k, v in want.items() if k[1] in ("ABCDE", "EDCBA", "CAEBD")}
