"""Language of each text: known words by their frequency per language, unseen words by character n-grams.

A word seen in training adds its log frequency in each language.  Any other word adds the mean over its longest
character n-grams that were seen, from five characters down to one.  The model is learned from a bounded sample of
labelled documents for each language and is small enough for every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.groups import saved
from tillbook.llm.textkeys import NO_LETTERS, folded, mix, pieces, spans, sums
from tillbook.session import ensure_importable

#: Labelled documents to learn from, for each language, on average.
SAMPLE = 4000
#: Words and n-grams that the model keeps for each language, its own most frequent ones.
FEATURES = 100_000
LONGEST = 5
UNDETERMINED = "und"
_VALUES = folded(NO_LETTERS)


def _distinct_words(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray, list[bytes]]]:
    """For each piece: first text, number of texts, text and code of each word, distinct keys and their spellings."""
    for p in pieces(pc.utf8_lower(texts)):
        starts, bounds = spans(p.data, p.bounds, NO_LETTERS)
        if not len(starts):
            continue
        keys, first, codes = np.unique(mix(sums(p.data, starts, _VALUES)), return_index=True, return_inverse=True)
        raw, apart = p.data.tobytes(), np.flatnonzero(NO_LETTERS[p.data])
        ends = np.append(apart, len(p.data))[np.searchsorted(apart, starts[first])]
        ends = np.minimum(ends, p.bounds[np.searchsorted(p.bounds, starts[first], "right")])
        owners = p.first + np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        yield p.first, len(bounds) - 1, owners, codes, keys, [raw[a:b] for a, b in zip(starts[first].tolist(), ends.tolist())]


def _ngrams(spellings: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """(word number, key) of each n-gram of each word; a blank stands before and after a word."""
    letters = np.frombuffer((" " + " ".join(s.decode("utf-8", "replace") for s in spellings) + " ").encode("utf-32-le"), "<u4")
    if len(letters) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    blank = letters == 32
    word = np.cumsum(blank) - 1
    values = mix(letters.astype(np.uint64))
    n = len(letters) - length + 1
    keys = np.full(n, length, np.uint64)
    inner = np.zeros(n, bool)
    for j in range(length):
        keys = mix(keys + values[j:j + n])
        if 0 < j < length - 1:
            inner |= blank[j:j + n]
    kept = ~blank if length == 1 else ~inner
    return word[:n][kept], keys[kept]


def learn(documents: DataFrame, sample: int = SAMPLE) -> dict:
    """Learn from documents (doc_id, text, lang); rows without a text, a language or an id are passed over.

    Returns the languages, and for each feature length (0: whole words) its keys and log frequencies.
    """
    ensure_importable(documents.sparkSession)
    labelled = documents.select("doc_id", "text", "lang").where(
        "lang is not null and text is not null and doc_id is not null")
    sizes = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return {"languages": [], "levels": {}}
    shares = F.create_map(*[x for lang in languages for x in (F.lit(lang), F.lit(sample / sizes[lang]))])
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 20)) < shares[F.col("lang")] * (1 << 20))

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
            for _, _, owners, codes, _, spellings in _distinct_words(batch["text"]):
                for k in np.unique(numbers[owners]).tolist():
                    counts = np.bincount(codes[numbers[owners] == k], minlength=len(spellings))
                    some = np.flatnonzero(counts)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(some), k, np.int64)), pa.array([spellings[i] for i in some.tolist()]).cast(pa.string()),
                         pa.array(counts[some])], names=["lang", "word", "n"])

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers, times = batch["lang"].to_numpy(), batch["n"].to_numpy()
            for _, _, owners, codes, keys, spellings in _distinct_words(batch["word"]):
                for k in np.unique(numbers[owners]).tolist():
                    own = numbers[owners] == k
                    counts = np.bincount(codes[own], weights=times[owners[own]], minlength=len(keys))
                    for length in range(LONGEST + 1):
                        word, grams = (np.arange(len(keys)), keys) if not length else _ngrams(spellings, length)
                        seen, at = np.unique(grams, return_inverse=True)
                        total = np.bincount(at, weights=counts[word], minlength=len(seen)).astype(np.int64)
                        some = total > 0
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(some.sum(), x, np.int64)) for x in (length, k)]
                            + [pa.array(seen[some].view(np.int64)), pa.array(total[some])],
                            names=["length", "lang", "feature", "n"])

    words = chosen.mapInArrow(count_words, "lang long, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    counted = saved(words.mapInArrow(count_features, "length long, lang long, feature long, n long")
                    .groupBy("length", "feature", "lang").agg(F.sum("n").alias("n")))
    # A small language has its own places, so its words stay beside those of a large one.
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "length", "feature"))
    frequent = counted.withColumn("place", place).where(F.col("place") <= FEATURES).select("length", "feature").distinct()
    sums_by_lang = [F.sum(F.when(F.col("lang") == k, F.col("n")).otherwise(0)).alias(f"n{k}") for k in range(len(languages))]
    kept = (counted.join(frequent, ["length", "feature"], "left_semi").groupBy("length", "feature")
            .agg(F.sum("n").alias("n"), *sums_by_lang).where("n > 1").toArrow())
    # Features that aren't kept count for the totals, so a language isn't the likelier the fewer of its own are.
    totals = np.ones((LONGEST + 1, len(languages)))
    for row in counted.groupBy("length", "lang").agg(F.sum("n").alias("n")).collect():
        totals[row["length"], row["lang"]] += row["n"]
    levels = {}
    for length in range(LONGEST + 1):
        own = kept.filter(pc.equal(kept["length"], length))
        counts = np.stack([own[f"n{k}"].to_numpy() for k in range(len(languages))], axis=1) + 0.5
        keys = own["feature"].to_numpy().view(np.uint64)
        order = np.argsort(keys)
        levels[length] = keys[order], np.log(counts / (totals[length] + 0.5 * len(keys)))[order]
    return {"languages": languages, "levels": levels}


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), max(0, len(keys) - 1))
    return at, (keys[at] == wanted) if len(keys) else np.zeros(len(wanted), bool)


def _word_scores(model: dict, keys: np.ndarray, spellings: list[bytes]) -> np.ndarray:
    scores = np.zeros((len(keys), len(model["languages"])))
    known, logs = model["levels"][0]
    at, hit = _find(known, keys)
    scores[hit] = logs[at[hit]]
    rest = np.flatnonzero(~hit)
    for length in range(LONGEST, 0, -1):
        if not len(rest):
            break
        word, grams = _ngrams([spellings[i] for i in rest.tolist()], length)
        known, logs = model["levels"][length]
        at, hit = _find(known, grams)
        count = np.bincount(word[hit], minlength=len(rest))
        for k in range(scores.shape[1]):
            scores[rest, k] = np.bincount(word[hit], weights=logs[at[hit], k], minlength=len(rest)) / np.maximum(count, 1)
        rest = rest[count == 0]
    return scores


def predict(documents: DataFrame, model: dict, *keep: str) -> DataFrame:
    """Add lang_pred, score (0 to 1: the posterior of that language) and margin to doc_id and the columns ``keep``.

    The margin is how much more likely, as a logarithm for each word, that language makes the text than the next one.  It
    is small if the text is in none of the languages, and null if only one was learned.  A text that is null or has no
    letter gets ``und`` with score 0 and no margin, as has every text if nothing was learned.
    """
    spark = documents.sparkSession
    ensure_importable(spark)
    shared, languages = spark.sparkContext.broadcast(model), model["languages"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals, sizes = np.zeros((len(batch), max(1, len(languages)))), np.zeros(len(batch))
            if languages:
                for first, n, owners, codes, keys, spellings in _distinct_words(batch["text"]):
                    sizes[first:first + n] += np.bincount(owners - first, minlength=n)
                    scores = _word_scores(shared.value, keys, spellings)[codes]
                    for k in range(scores.shape[1]):
                        totals[first:first + n, k] += np.bincount(owners - first, weights=scores[:, k], minlength=n)
            best = totals.argmax(axis=1)
            score = 1 / np.exp(totals - totals.max(axis=1, keepdims=True)).sum(axis=1)
            spoken = pc.fill_null(pc.match_substring_regex(batch["text"], r"\p{L}"), False).to_numpy(zero_copy_only=False)
            spoken = spoken & bool(languages)
            names = pa.array([languages[k] if s else UNDETERMINED for k, s in zip(best.tolist(), spoken.tolist())], pa.string())
            margin = -np.diff(np.sort(totals, axis=1)[:, :-3:-1], axis=1).sum(axis=1) / np.maximum(sizes, 1)
            margin = pa.array(margin, mask=~spoken | (len(languages) < 2))
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in ("doc_id", *keep)), names, pa.array(np.where(spoken, score, 0.0)), margin],
                names=["doc_id", *keep, "lang_pred", "score", "margin"])

    columns = documents.select("doc_id", *keep, *(["text"] if "text" not in keep else []))
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in columns.select("doc_id", *keep).schema)
    return columns.mapInArrow(run, f"{kinds}, lang_pred string, score double, margin double")


def identify_languages(documents: DataFrame, learn_from: Column, *keep: str) -> DataFrame:
    """Predict the language of every document with a model learned from the rows where ``learn_from`` holds."""
    return predict(documents, learn(documents.where(learn_from)), *keep)
