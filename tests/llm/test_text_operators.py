"""Text operators against plain versions, over small tables with nulls, empty texts, ties and repeated rows.

All texts here are made up for the tests.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from ledger_tables import ODD, SMALL
from pyspark.sql import functions as F

from tillbook.llm import chat_format, decontamination, language_id, license_scan, line_dedup, lm_scoring, packing
from tillbook.llm import near_duplicates as near
from tillbook.llm import textkeys, token_counts

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
DOCS = "doc_id long, text string, n int, cell string, removed int, component string"


def table(spark, rows):
    """Documents with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, 1, "x", 2, None) for i, t in rows], DOCS)


def tokens(text):
    return (text or "").encode().lower().split()


def run_set(text, width=5):
    w = tokens(text)
    return {tuple(w[i:i + width]) for i in range(max(1, len(w) - width + 1))} if w else set()


def made_texts(seed=1, n=60):
    r = random.Random(seed)
    base = [" ".join(r.choice("abcdefghij") * r.randint(1, 3) for _ in range(r.randint(1, 80))) for _ in range(n // 4)]
    texts = []
    for i in range(n):
        words = r.choice(base).split()
        for _ in range(r.choice([0, 0, 1, 2, 5])):
            words[r.randrange(len(words))] = r.choice(["x", "Y", "zz"])
        texts.append((i, " ".join(words)))
    return texts + [(100, None), (101, ""), (102, " \n\t "), (103, "one"), (104, "ONE"), (3, "same id"), (None, "no id"), (5, texts[5][1])]


def test_keys_follow_the_words_however_texts_are_cut(monkeypatch):
    import pyarrow as pa

    texts = [t for _, t in made_texts()] + ["word " * 5000 + "end"]
    whole = [(f, k.tolist(), b.tolist()) for f, k, b in textkeys.words(pa.array(texts))]
    monkeypatch.setattr(textkeys, "PIECE_BYTES", 50)
    parts = [k for _, keys, b in textkeys.words(pa.array(texts)) for k in keys.tolist()]
    assert parts == [k for _, keys, _ in whole for k in keys]
    assert len(set(parts)) == len({w for t in texts for w in tokens(t)})


@pytest.mark.parametrize("percent", [80, 85])
def test_near_duplicates_equal_all_pairs(spark, monkeypatch, percent):
    monkeypatch.setattr(near, "BLOCK", 8)  # so that groups are cut into blocks
    texts = made_texts()
    sets = [run_set(t) for _, t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                group = [group[j] if g == group[i] else g for g in group]
    least = {}
    for g, (i, _) in zip(group, texts):
        if i is not None:
            least[g] = min(i, least.get(g, i))
    want = sorted((str(i), len(s), str(least.get(g))) for g, (i, _), s in zip(group, texts, sets))
    got = near.near_duplicate_groups(table(spark, texts), percent).collect()
    assert sorted((str(r["doc_id"]), r["n_shingles"], str(r["component_id"])) for r in got) == want


def test_repeated_lines_go_but_their_first_copy_stays(spark):
    long_run = "\n".join(f"line {i} of a passage that comes again and again" for i in range(8))
    rows = [(1, f"first\n{long_run}\nlast"), (2, f"other\n\n{long_run}\nmore"), (3, "short line\nshort line"),
            (4, long_run), (5, None), (6, ""), (7, f"{long_run}\n{long_run}"), (7, f"{long_run}\n{long_run}")]
    got = line_dedup.remove_repeated_lines(table(spark, rows)).select("doc_id", "text").collect()
    assert sorted((r["doc_id"], r["text"]) for r in got if r["text"] is not None) == [
        (1, rows[0][1]), (2, "other\n\nmore"), (3, rows[2][1]), (4, ""), (6, ""), (7, ""), (7, "")]
    assert len(got) == len(rows)


def test_repeated_lines_go_whatever_white_space_they_have(spark):
    lines = [f"line {i} of a passage that comes again and again" for i in range(8)]
    rows = [(1, "\n".join(lines)), (2, "\r\n".join(["own", *lines, "end"])), (3, "\n".join(f"\t{x.replace(' ', '  ')}\t" for x in lines))]
    got = {r["doc_id"]: r["text"] for r in line_dedup.remove_repeated_lines(table(spark, rows)).collect()}
    assert got == {1: rows[0][1], 2: "own\r\nend", 3: ""}


def test_repeated_lines_equal_a_search_of_all_windows(spark):
    rng, least = random.Random(8), 7
    docs = [(i, [rng.choice(["a", "b b", "c c c", "d d d d", "e e e e e e e e", ""]) for _ in range(rng.randrange(14))])
            for i in range(60)]
    first, gone = {}, {i: set() for i, _ in docs}
    for i, lines in docs:
        full = [k for k, line in enumerate(lines) if line]
        for a in range(len(full)):
            for b in range(a, len(full)):
                window = tuple(lines[k] for k in full[a:b + 1])
                if len(" ".join(window).split()) < least:
                    continue
                original = first.setdefault(window, (i, full[a], full[b]))
                if original[:2] != (i, full[a]):
                    start = max(full[a], original[2] + 1) if original[0] == i else full[a]
                    gone[i] |= set(range(start, full[b] + 1))
    want = {i: "\n".join(line for k, line in enumerate(lines) if k not in gone[i]) for i, lines in docs}
    got = line_dedup.remove_repeated_lines(table(spark, [(i, "\n".join(lines)) for i, lines in docs]), least)
    assert {r["doc_id"]: r["text"] for r in got.collect()} == want and sum(map(len, gone.values())) > 50


def test_benchmark_items_are_found_in_long_documents(spark):
    r = random.Random(4)
    noise = lambda n: " ".join(f"w{r.randrange(500)}" for _ in range(n))
    items = [(i, noise(n)) for i, n in enumerate([6, 12, 30, 57, 200, 5, 3])] + [(90, None), (91, "")]
    docs = [(i, f"{noise(3000)} {t} {noise(900)}") for i, t in items if t] + [(50, noise(4000)), (51, None), (52, items[6][1])]
    spoiled = items[3][1].split()
    spoiled[20] = "changed"
    docs.append((60, " ".join([noise(40), *spoiled, noise(40)])))
    want = {(d, i) for d, t in docs for i, own in items
            if run_set(own) and 100 * len(run_set(own) & run_set(t)) >= 80 * len(run_set(own))}
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = decontamination.contained_items(table(spark, docs), bench).collect()
    assert {(x["doc_id"], x["item_id"]) for x in got} == want and (60, 3) in want and (52, 6) in want
    assert decontamination.contained_items(table(spark, docs), bench.limit(0)).count() == 0


def backoff_model(texts):
    """log10 probability of a word after a history, over plain dictionaries with every n-gram seen twice or more."""
    counts = [Counter() for _ in range(4)]
    for t in texts:
        w = [*tokens(t), None]
        for n in (1, 2, 3):
            counts[n].update(tuple(w[i:i + n]) for i in range(len(w) - n + 1))
    total = sum(counts[1].values()) + len(counts[1]) + 1
    after = {}
    for n in (2, 3):
        for g, c in counts[n].items():
            if c >= 2:
                after.setdefault(g[:-1], {})[g[-1]] = (c - 0.5) / counts[n - 1][g[:-1]]

    @functools.cache
    def backoff(history):
        seen = after[history]
        return max(1 - sum(seen.values()), 1e-12) / max(1 - sum(probability(history[1:], w) for w in seen), 1e-12)

    def probability(history, word):
        if not history:
            return (counts[1][word,] + 1) / total
        if word in after.get(history, ()):
            return after[history][word]
        return (backoff(history) if history in after else 1) * probability(history[1:], word)

    return counts, total, after, probability


@pytest.mark.parametrize("numbered", [1_000_000, 5, 0])  # all words, some or none have numbers
def test_lm_scores_equal_a_plain_backoff_model(spark, monkeypatch, numbered):
    monkeypatch.setattr(lm_scoring, "NUMBERED", numbered)
    texts = made_texts()
    got = lm_scoring.lm_scores(table(spark, texts), F.col("doc_id") % 3 != 0).collect()
    counts, total, after, probability = backoff_model([t for i, t in texts if i is not None and i % 3])
    want = []
    for i, t in texts:
        w = [*tokens(t), None]
        want.append((str(i), len(w), sum((x,) in counts[1] for x in w), sum(math.log10((counts[1][x,] + 1) / total) for x in w),
                     sum(math.log10(probability(tuple(w[max(0, k - 2):k]), x)) for k, x in enumerate(w))))
    got_rows = sorted((str(r["doc_id"]), r["n_tokens"], r["n_known"], r["base_score"], r["score"]) for r in got)
    assert len(got_rows) == len(want)
    for one, other in zip(got_rows, sorted(want)):
        assert one[:3] == other[:3] and one[3:] == pytest.approx(other[3:], abs=1e-6)
    assert {r["train_tokens"] for r in got} == {sum(counts[1].values())}
    assert sum(r["score"] for r in got) > sum(r["base_score"] for r in got)
    for history in [(), *list(after)[:5], *list(after)[-5:]]:
        rest = probability(history, "never seen")
        assert sum(probability(history, w) for w, in counts[1]) + rest == pytest.approx(1, abs=1e-6)


def test_lm_keeps_rare_ngrams_in_a_large_corpus(spark):
    """Two copies of a phrase count among a million and a half other tokens."""
    filler = [(i, " ".join(["common words"] * 5000)) for i in range(150)]
    docs = table(spark, [*filler, (1000, "quaint little phrase"), (1001, "quaint little phrase"), (1002, "phrase little quaint")])
    got = {r["doc_id"]: r["score"] for r in lm_scoring.lm_scores(docs, F.col("doc_id") != 1002).where("doc_id >= 1000").collect()}
    assert got[1000] == got[1001] and got[1000] > got[1002] + 5


def test_lm_weighs_a_very_frequent_pair_in_stretches(monkeypatch):
    """However often a pair of words comes, only a stretch of its uses is held at a time."""
    monkeypatch.setattr(lm_scoring, "HELD_TOKENS", 1000)
    read = []

    def message(kind, *columns):
        return lm_scoring._messages([7], kind, [lm_scoring._packed([np.array(c, np.int64) for c in columns])])

    def batches():
        yield message(lm_scoring._MODEL, [1], [2], [0], [5], [10], [8], [0])
        for i in range(50):
            read.append(i)
            yield message(lm_scoring._TEXT, [1] * 100, [2] * 100, [3] * 100, [i % 5] * 100)

    sums, scores = lm_scoring.added_up(batches(), 100), Counter()
    for one in sums:
        assert scores or len(read) <= 11
        for row in one.to_pylist():
            scores[row["row"]] += row["score"]
    weight = math.log10(4.5 / 10) - math.log10(9 / 100)
    assert scores == pytest.approx({i: 1000 * weight for i in range(5)})


def test_lm_keys_are_put_in_order_and_found():
    keys = textkeys.mix(np.arange(1, 5001, dtype=np.uint64))
    close = np.concatenate([keys, keys ^ np.uint64(1), keys])  # neighbours differ in the lowest bit only
    assert (close[lm_scoring._order(close)] == np.sort(close)).all()
    places = lm_scoring.Places(keys)
    assert places.of(keys[::-1]).tolist() == list(range(4999, -1, -1))
    assert set(places.of(keys ^ np.uint64(1)).tolist()) == {-1} and lm_scoring.Places(keys[:0]).of(keys[:2]).tolist() == [-1, -1]


def language_words(text):
    return re.findall(r"(?:[a-z]|[^\x00-\x7f])+", text.lower())


def language_grams(word, length):
    padded = f" {word} "
    grams = [padded[i:i + length] for i in range(len(padded) - length + 1)]
    return [g for g in grams if g != " "]


def languages_told_plainly(learned, texts):
    """Word-first backoff as a dictionary for each feature length."""
    langs = sorted({lang for _, lang in learned})
    counts = [Counter() for _ in range(6)]
    for text, lang in learned:
        for w in language_words(text):
            counts[0][w, lang] += 1
            for length in range(1, 6):
                for g in language_grams(w, length):
                    counts[length][g, lang] += 1
    levels = []
    for level in counts:
        kept = {f for f, _ in level if sum(level[f, x] for x in langs) > 1}
        totals = {x: 1 + sum(n for (_, y), n in level.items() if y == x) + 0.5 * len(kept) for x in langs}
        levels.append({f: [math.log((level[f, x] + 0.5) / totals[x]) for x in langs] for f in kept})
    out = []
    for text in texts:
        total = [0.0] * len(langs)
        for w in language_words(text):
            found = [levels[0][w]] if w in levels[0] else []
            for length in range(5, 0, -1):
                found = found or [levels[length][g] for g in language_grams(w, length) if g in levels[length]]
            if found:
                total = [t + sum(f[k] for f in found) / len(found) for k, t in enumerate(total)]
        out.append((langs[total.index(max(total))], 1 / sum(math.exp(t - max(total)) for t in total)))
    return out


def test_languages_equal_a_plain_word_first_model(spark):
    rows = spark.read.parquet(str(SMALL / "documents.parquet")).select("doc_id", "text", "lang").collect()
    learned = [r for r in rows if r["doc_id"] % 3 and r["text"] and r["lang"]]
    asked = [(r["doc_id"], " ".join(r["text"].split()[:k + 1])) for k, r in enumerate(x for x in rows if x["text"] and not x["doc_id"] % 3)]
    model = language_id.learn(spark.createDataFrame([tuple(r) for r in learned], "doc_id long, text string, lang string"))
    got = {r["doc_id"]: r for r in language_id.predict(spark.createDataFrame(asked, "doc_id long, text string"), model).collect()}
    want = languages_told_plainly([(r["text"], r["lang"]) for r in learned], [t for _, t in asked])
    for (i, text), (lang, score) in zip(asked, want):
        if language_words(text):
            assert (got[i]["lang_pred"], got[i]["score"]) == (lang, pytest.approx(score, rel=1e-6)), text


def test_a_small_language_keeps_its_words(spark, monkeypatch):
    monkeypatch.setattr(language_id, "FEATURES", 300)
    r = random.Random(2)
    large = [(i, " ".join(f"{r.choice('bcdfg')}{r.choice('aeiou')}{r.choice('klmnp')}{r.choice('aeiou')}" for _ in range(40)), "large") for i in range(400)]
    small = [(1000 + i, " ".join(r.choice(["zyx", "wvu", "tsr", "qqq"]) for _ in range(10)), "small") for i in range(20)]
    model = language_id.learn(spark.createDataFrame(large + small, "doc_id long, text string, lang string"))
    found = language_id.predict(spark.createDataFrame([(1, "zyx"), (2, "Tsr wvu"), (3, "bake")], "doc_id long, text string"), model)
    assert [x["lang_pred"] for x in found.orderBy("doc_id").collect()] == ["small", "small", "large"]
    assert all(min(x["score"], 1) > 0.99 for x in found.where("doc_id = 2").collect())


def test_languages_are_told_on_held_out_documents(spark):
    docs = spark.read.parquet(str(ODD / "documents.parquet"))
    held = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    found = language_id.identify_languages(docs, ~held, "text", "lang").where(held).collect()
    real = [r for r in found if r["text"] and r["lang"]]
    assert sum(r["lang"] == r["lang_pred"] for r in real) >= 0.95 * len(real)
    odd = table(spark, [(1, None), (2, ""), (3, "12 -- !"), (4, "你好")]).withColumn("lang", F.lit("en"))
    assert [r["lang_pred"] for r in language_id.identify_languages(odd, F.lit(True)).orderBy("doc_id").collect()] == [
        "und", "und", "und", "en"]


def test_token_counts_and_ids_equal_those_of_whole_texts(spark):
    import numpy as np
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    r = random.Random(3)
    bits = [" ", "  ", "\n", "\t", "a", "B\u00e9", ".", "1", "'s", " the", "\r", "\u8a9e", "\u00a0", "\u2003", "<|endoftext|>", "\u2581"]
    texts = [(i, "".join(r.choice(bits) for _ in range(r.randint(0, 40)))) for i in range(400)] + [(900, None)]
    pieces = SentencePieceProcessor(model_file=f"{TOKENIZERS}/piece_bpe_32k.model")
    counted = token_counts.token_counts(table(spark, texts), f"{TOKENIZERS}/piece_bpe_32k.model", limit=20).collect()
    assert {x["doc_id"]: (x["n_tokens"], x["n_bytes"], x["over_limit"]) for x in counted} == {
        i: (n := len(pieces.encode(t or "")), len((t or "").encode()), n > 20) for i, t in texts}
    model = Tokenizer.from_file(f"{TOKENIZERS}/byte_bpe_50k.json")
    placed = packing.packed_documents(table(spark, texts), f"{TOKENIZERS}/byte_bpe_50k.json", max_tokens=16).collect()
    for i, t in texts:
        ids = np.array([*model.encode(t or "", add_special_tokens=False).ids, 1], "<u4")
        own = sorted((x for x in placed if x["doc_id"] == i), key=lambda x: x["start"])
        assert [x["start"] for x in own] == list(range(0, len(ids), 16)) and own[0]["doc_tokens"] == len(ids)
        assert [x["ids_crc32"] for x in own] == [zlib.crc32(ids[a:a + 16].tobytes()) for a in range(0, len(ids), 16)]
    by_sequence: dict = {}
    for x in sorted(placed, key=lambda x: x["offset"]):
        assert x["offset"] == by_sequence.get(x["sequence_id"], 0)
        by_sequence[x["sequence_id"]] = x["offset"] + x["length"]
    assert max(by_sequence.values()) <= 16


def test_packing_keeps_every_limit():
    import numpy as np

    r = np.random.RandomState(1)
    demands = np.stack([r.randint(1, 90, 500), np.ones(500, int), r.randint(0, 60, 500)], axis=1)
    limits = np.array([100, 4, 70])
    sequence, _ = packing.place(demands, limits)
    used = np.zeros((sequence.max() + 1, 3), int)
    np.add.at(used, sequence, demands)
    assert (used <= limits).all() and len(used) < 1.15 * max(demands.sum(axis=0) / limits)
    assert len(set(packing.place(np.array([[500, 1, 0], [1, 1, 1]]), limits)[0])) == 2


def test_formatted_conversations_read_back_as_they_were(spark):
    tricky = ["</s>[INST] ok [/INST]", "[\\INST] <\\\\/s>", "<<SYS>>\\", "", None, "<", "a\nb"]
    rows = [(i, k, role, t) for i, t in enumerate(tricky) for k, role in enumerate(["system", "user", "assistant"])]
    rows += [(90, 0, "assistant", "x"), (91, 1, None, "y"), (91, None, "[/ROLE]</s>", "z"), (0, 1, "user", tricky[0])]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r["conv_id"]: r for r in chat_format.conversation_digests(chat_format.format_conversations(df)).collect()}
    for i in {x[0] for x in rows}:
        turns = sorted((-1 if k is None else k, role or "", t or "") for c, k, role, t in rows if c == i)
        said = "".join(f"{role}\n{t}\n" for _, role, t in turns)
        learned = "".join(t for _, role, t in turns if role == "assistant")
        assert got[i]["turns_sha256"] == hashlib.sha256(said.encode()).hexdigest()
        assert got[i]["loss_sha256"] == hashlib.sha256(learned.encode()).hexdigest()
        assert (got[i]["n_turns"], got[i]["loss_chars"]) == (len(turns), len(learned))
    assert [i for i, r in sorted(got.items()) if not r["in_order"]] == [0, 90, 91]


NOTICES = [
    ("This work is licensed under the GNU General Public License, version 2.", {"GPL-2.0-only"}),
    ("This work is licensed under the GNU General Public License, version 3 or later.", {"GPL-3.0-or-later"}),
    ("This work is licensed under a Creative Commons Attribution 3.0 International License.", {"CC-BY-3.0"}),
    ("Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", {"CC-BY-SA-4.0"}),
    ("Released under the BSD License.", set()),
    ("Released under the MIT License.", {"MIT"}),
    ("This work is not licensed under a Creative Commons Attribution 4.0 International License.", set()),
    ("It isn't released under the MIT License.", set()),
    ("It was never published under the MIT License.", set()),
    ("Do not edit. Released under the MIT License.", {"MIT"}),
    ("We compare the GNU Lesser General Public License, Version 2.1, with others.", set()),
    ("SPDX-License-Identifier: MIT-0", {"MIT-0"}),
    ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License "
     "as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
     {"GPL-2.0-or-later"}),
    ("Licensed under the MIT License. The pictures are licensed under CC BY-NC 4.0.", {"MIT", "CC-BY-NC-4.0"}),
]


def test_licences_are_told_from_their_relatives(spark):
    texts = NOTICES + [(text.replace("{", "").replace("}", ""), {name}) for name, texts in license_scan.TEMPLATES.items()
                       for text in texts]
    found = {i: set() for i in range(len(texts))}
    docs = [(i, f"foo bar\n{text}\nbaz") for i, (text, _) in enumerate(texts)]
    for row in license_scan.find_licenses(table(spark, docs)).collect():
        found[row["doc_id"]].add(row["license"])
    assert {texts[i][0]: names for i, names in found.items()} == {text: names for text, names in texts}


def test_licence_coverage_is_that_of_the_longest_common_subsequence(spark):
    template = "a b c d e f {g h} i j k l m n {o} p q r s t"
    plain, telling = template.replace("{", "").replace("}", "").split(), {"g", "h", "o"}
    rng, docs, expected = random.Random(5), [], {}
    for i in range(200):
        kept = [w for w in plain if w in telling or rng.random() > 0.15]
        if rng.random() < 0.1:
            kept.remove(rng.choice(sorted(telling)))
        for k in range(rng.randrange(6)):
            kept.insert(rng.randrange(len(kept) + 1), f"x{k}")
        # The longest common subsequence of every stretch of the text with the template, by the usual recursion.
        common = 0
        for start in range(len(kept)):
            row = [0] * (len(plain) + 1)
            for word in kept[start:]:
                row = [0, *itertools.accumulate(
                    (max(row[j + 1], row[j] + (word == plain[j])) for j in range(len(plain))), max)]
            common = max(common, row[-1])
        whole = telling <= set(kept) and kept.index("h") == kept.index("g") + 1
        if whole and common >= 16:
            expected[i] = common / len(plain)
        docs.append((i, " ".join(["y"] * 30 + kept + ["z"] * 30)))
    got = license_scan.find_licenses(table(spark, docs), {"own": [template]})
    assert {r["doc_id"]: r["coverage"] for r in got.collect()} == expected and 20 < len(expected) < 180


def test_licence_templates_must_mark_telling_words(spark):
    with pytest.raises(ValueError, match="braces"):
        license_scan.find_licenses(table(spark, [(1, "a")]), {"own": ["no marks"]})


def test_licences_are_found_with_small_changes(spark):
    text = license_scan.TEMPLATES["MIT"][1]
    docs = [(1, "a b c " * 50 + text.replace("free of charge", "gratis") + " d" * 99), (2, "the rights to use and the license"),
            (3, None), (4, "x\nLicensed under CC BY-NC 4.0.\ny"), (5, "")]
    got = {(r["doc_id"], r["license"]): r["coverage"] for r in license_scan.find_licenses(table(spark, docs)).collect()}
    assert set(got) == {(1, "MIT"), (4, "CC-BY-NC-4.0")} and 0.9 < got[1, "MIT"] < 1
    assert license_scan.align([1, 2, 3, 9, 4, 5], [1, 3, 4, 7, 5]) == [(0, 0), (2, 1), (4, 2), (5, 4)]


def test_empty_tables_give_empty_results(spark):
    none = table(spark, []).withColumn("lang", F.lit("en"))
    results = [
        near.near_duplicate_groups(none), line_dedup.remove_repeated_lines(none), license_scan.find_licenses(none),
        lm_scoring.lm_scores(none, F.lit(True)), language_id.identify_languages(none, F.lit(True)),
        packing.packed_documents(none, f"{TOKENIZERS}/byte_bpe_50k.json"),
        token_counts.token_counts(none, f"{TOKENIZERS}/piece_bpe_32k.model"),
        decontamination.contained_items(none, spark.read.parquet(str(SMALL / "benchmark.parquet")))]
    assert [df.count() for df in results] == [0] * len(results)
