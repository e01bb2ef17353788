"""Log-probability of whole texts under a word n-gram model that is learned from the corpus.

All words are counted, and all n-grams of two and three words that occur twice or more are kept, however large the
corpus is.  They form a backoff automaton: a state for each history, an arc for each word seen after it and a failure
arc, weighted with the backoff factor, to the next shorter history.  The automaton is never in one place.  Each n-gram
has one weight instead: what its arc adds to the failure path that it spares.  The log-probability of a text is then
the sum of the weights of all n-grams in it, and each task adds up those of its own histories.

A text is its words (``[^\\x20\\x09-\\x0D]+``, with A-Z lower-cased) and one end token; null counts as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.groups import by_cell, stored
from tillbook.llm.textkeys import mix, words
from tillbook.session import ensure_importable, new_run_dir

#: Most words with a short number of up to 20 bits, which every task knows: the most frequent ones.
NUMBERED = 1_000_000
#: Tokens whose n-grams are brought together before they are sent to other tasks or weighed.
HELD_TOKENS = 1 << 20
#: Rows of packed n-grams are long, so few go to a Python worker at once; the tables between the steps are large.
STORING = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20), "spark.sql.parquet.compression.codec": "zstd"}
#: Fewest occurrences of an n-gram with an arc of its own.
LEAST = 2
#: What is taken off each count of an n-gram for the words not seen after its history.
DISCOUNT = 0.5
END = mix(np.array([1], np.uint64))[0]
#: Tokens whose histories share a cell, and the fewest cells.
CELL_TOKENS, CELLS = 1 << 21, 64
_LEAST_LEFT = 1e-12
_PLACE_BITS, _WORD_BITS = 21, 21


def _tokens(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for first, keys, bounds in words(texts):
        yield first, np.insert(keys, bounds[1:], END), bounds + np.arange(len(bounds))


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, n) for each distinct token of the texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [keys.view(np.int64) for _, keys, _ in _tokens(batch["text"])]
            values, counts = np.unique(np.concatenate(parts) if parts else np.zeros(0, np.int64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(values), pa.array(counts)], names=["word", "n"])

    return texts.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _least_numbered(counts: DataFrame) -> int:
    """The smallest count from which on there are no more than ``NUMBERED`` words."""
    # Counts are put into classes, an eighth of a doubling each, so there are a few hundred rows at most.
    classes = counts.groupBy(F.floor(F.log2("n") * 8).alias("size")).agg(F.min("n").alias("n"), F.count(F.lit(1)).alias("words"))
    words, least = 0, 1 << 62
    for row in classes.orderBy(F.desc("size")).collect():
        words += row["words"]
        if words > NUMBERED:
            break
        least = row["n"]
    return least


class Places:
    """Finds 64-bit keys in an array of distinct ones, in a few steps each however many there are.

    Each key has a slot in a table.  Where several have the same, the first one gets it, and the others go to the next table.
    """

    def __init__(self, keys: np.ndarray) -> None:
        self.keys, self.tables = keys, []
        left = np.arange(len(keys), dtype=np.int32)
        while len(left):
            table = np.full(2 << len(left).bit_length(), -1, np.int32)
            slots = self._slots(keys[left], len(self.tables), len(table))
            table[slots[::-1]] = left[::-1]
            self.tables.append(table)
            left = left[table[slots] != left]

    @staticmethod
    def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (keys * np.uint64(0x9E3779B97F4A7C15 + 2 * level * 0x632BE59BD9B4E019 & (1 << 64) - 1)
                >> np.uint64(65 - size.bit_length())).view(np.int64)

    def of(self, wanted: np.ndarray) -> np.ndarray:
        """The place of each wanted key, -1 for those that aren't there."""
        if not self.tables:
            return np.full(len(wanted), -1, np.int32)
        places = self.tables[0][self._slots(wanted, 0, len(self.tables[0]))]
        open_ = np.flatnonzero((self.keys[places] != wanted) & (places >= 0))
        for level, table in enumerate(self.tables[1:], 1):
            keys = wanted[open_]
            found = places[open_] = table[self._slots(keys, level, len(table))]
            open_ = open_[(self.keys[found] != keys) & (found >= 0)]
        places[open_] = -1
        return places


class Numbers:
    """Numbers from 1 on for frequent words, the most frequent first; others are named by their keys, below 0."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.places = Places(keys[np.argsort(-counts, kind="stable")])

    def of(self, keys: np.ndarray) -> np.ndarray:
        places = self.places.of(keys)
        return np.where(places < 0, (keys | np.uint64(1 << 63)).view(np.int64), places + 1)


def _cell(u: np.ndarray, v: np.ndarray, cells: int) -> np.ndarray:
    return (mix(mix(u.view(np.uint64)) + v.view(np.uint64)) % np.uint64(cells)).astype(np.int64)


def _packed(columns: list[np.ndarray]) -> bytes:
    """Columns of 64-bit numbers, byte by byte of equal rank, so that small and sorted ones take little room."""
    raw = np.stack(columns).view(np.uint8).reshape(len(columns), -1, 8).transpose(0, 2, 1).tobytes()
    return len(columns[0]).to_bytes(8, "little") + pa.compress(raw, codec="zstd", asbytes=True)


def _unpacked(parts: list[bytes], width: int) -> np.ndarray:
    out = [np.zeros((width, 0), np.int64)]
    for part in parts:
        n = int.from_bytes(part[:8], "little")
        raw = pa.decompress(part[8:], decompressed_size=n * width * 8, codec="zstd", asbytes=True)
        out.append(np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(width, 8, n).transpose(0, 2, 1))
                   .view(np.int64).reshape(width, n))
    return np.concatenate(out, axis=1)


def _triples(numbers: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Where each pair of neighbours in a text starts, its two words and the word after it, 0 after the end token."""
    at = np.delete(np.arange(len(numbers)), bounds[1:] - 1)
    after = np.append(numbers, 0)
    after[bounds] = 0
    return at, numbers[at], numbers[at + 1], after[at + 2]


def _held(parts: Iterator[list[np.ndarray]]) -> Iterator[list[np.ndarray]]:
    """The same columns in longer stretches, which repeat more and so take less room."""
    held: list[list[np.ndarray]] = []
    size = 0
    for part in parts:
        held.append(part)
        size += len(part[0])
        if size >= HELD_TOKENS:
            yield from _cut(held, size)
            held, size = [], 0
    if size:
        yield from _cut(held, size)


def _cut(held: list[list[np.ndarray]], size: int) -> Iterator[list[np.ndarray]]:
    columns = [np.concatenate(c) for c in zip(*held)]
    for at in range(0, size, 1 << _PLACE_BITS):  # a single text may be longer
        yield [c[at:at + (1 << _PLACE_BITS)] for c in columns]


def _starts(*columns: np.ndarray) -> np.ndarray:
    """Where a new combination begins in sorted columns."""
    fresh = np.ones(len(columns[0]), bool)
    fresh[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return np.flatnonzero(fresh)


def _order(keys: np.ndarray) -> np.ndarray:
    """The order of evenly spread 64-bit keys.

    NumPy sorts numbers many times faster than it finds their order, so places are sorted along in the low bits.
    What these bits would have told apart is nearly in order then, which a stable sort makes use of.
    """
    low = np.uint64((1 << len(keys).bit_length()) - 1)
    order = (np.sort(keys & ~low | np.arange(len(keys), dtype=np.uint64)) & low).view(np.int64)
    return order[np.argsort(keys[order], kind="stable")]


def _by_cell(cells: int, columns: list[np.ndarray]) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Columns of each cell, with equal n-grams side by side, but for a few with rare words."""
    places = np.arange(len(columns[0]))

    def short(words: np.ndarray) -> np.ndarray:
        rare = 1 << _WORD_BITS - 1
        return np.where(words < 0, words & rare - 1 | rare, words)

    def sort(high: np.ndarray, low: np.ndarray) -> np.ndarray:
        return np.sort((high << _WORD_BITS | low) << _PLACE_BITS | places) & (1 << _PLACE_BITS) - 1

    cell = _cell(columns[0], columns[1], cells)
    order = sort(short(columns[1]), short(columns[2]))
    order = order[sort(cell[order], short(columns[0][order]))]
    cell, columns = cell[order], [c[order] for c in columns]
    cuts = [*_starts(cell).tolist(), len(cell)]
    for a, b in zip(cuts, cuts[1:]):
        yield int(cell[a]), [c[a:b] for c in columns]


def _summed(keys: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """One column for each key that comes ``LEAST`` times or more, with the sum of the last row."""
    order = _order(keys)
    first = _starts(keys[order])
    n = np.add.reduceat(grams[-1][order], first)
    found = grams[:, order[first[n >= LEAST]]]
    found[-1] = n[n >= LEAST]
    return found


def count_ngrams(texts: DataFrame, numbers, cells: int) -> DataFrame:
    """(u, v, w, n) for each pair (w = 0) and triple of words that occurs ``LEAST`` times or more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in _held(_triples(numbers.value.of(keys), bounds)[1:]
                             for batch in batches for _, keys, bounds in _tokens(batch["text"])):
            found = []
            for cell, own in _by_cell(cells, columns):
                first = _starts(*own)
                found.append((cell, _packed([*(c[first] for c in own), np.diff(np.append(first, len(own[0])))])))
            yield pa.RecordBatch.from_arrays([pa.array([c for c, _ in found], pa.int64()),
                                              pa.array([x for _, x in found], pa.binary())], names=["cell", "grams"])

    def count(cell: pa.Table) -> pa.Table:
        grams = _unpacked(cell["grams"].to_pylist(), 4)
        pairs = _summed(_keys(*grams[:2]), grams)
        pairs[2] = 0
        triples = _summed(_keys(*grams[:3]), grams)
        found = np.concatenate([pairs, triples[:, triples[2] != 0]], axis=1)
        return pa.table(dict(zip("uvwn", found[:, np.lexsort(found[2::-1])])))

    return by_cell(texts.select("text").mapInArrow(run, "cell long, grams binary"), count,
                   "u long, v long, w long, n long")


def _sent(cells: int, columns: list[np.ndarray], kind: int) -> pa.RecordBatch:
    found = [(cell, _packed(own)) for cell, own in _by_cell(cells, columns)] if len(columns[0]) else []
    return _messages([c for c, _ in found], kind, [x for _, x in found])


def _messages(cells: list[int], kind: int, grams: list[bytes]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(cells, pa.int64()), pa.array([kind] * len(cells), pa.int64()),
                                       pa.array(grams, pa.binary())], names=["cell", "kind", "grams"])


def with_shorter(grams: DataFrame, counts: DataFrame, total: int, folder: str) -> tuple[DataFrame, DataFrame]:
    """Words (u, n, base, failure), and n-grams (u, v, w, n, a, b, failure) with the counts needed to weigh them.

    For a pair, a and b count its two words, and the failure is that of its first word.  For a triple, a counts its last
    two words and b the middle one.
    """
    def log_left(share: Column) -> Column:
        return F.log10(F.greatest(1 - F.sum(share), F.lit(_LEAST_LEFT)))

    first, second = (counts.select(F.col("u").alias(word), F.col("n").alias(name)) for word, name in (("u", "a"), ("v", "b")))
    pairs = stored(grams.where("w = 0").join(first, "u").join(second, "v").select("u", "v", "n", "a", "b"), f"{folder}/pairs", STORING)
    failures = pairs.groupBy("u").agg((log_left((F.col("n") - DISCOUNT) / F.col("a"))
                                       - log_left((F.col("b") + 1) / F.lit(float(total)))).alias("failure"))
    single = stored(counts.join(failures, "u", "left").select(
        "u", "n", F.log10((F.col("n") + 1) / F.lit(float(total))).alias("base"),
        F.coalesce("failure", F.lit(0.0)).alias("failure")), f"{folder}/words", STORING)
    none = F.lit(0).cast("long")
    arcs = pairs.join(single.select("u", "failure"), "u").select("u", "v", none.alias("w"), "n", "a", "b", "failure")
    longer = grams.where("w <> 0").join(
        pairs.select(F.col("u").alias("v"), F.col("v").alias("w"), F.col("n").alias("a"), F.col("a").alias("b")), ["v", "w"])
    return single, arcs.unionByName(longer.withColumn("failure", F.lit(0.0)))


def _keys(*columns: np.ndarray) -> np.ndarray:
    keys = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        keys = mix(keys * np.uint64(3) + column.view(np.uint64) + np.uint64(1))
    return keys


_MODEL, _TEXT, _WHOLE = range(3)
_SUMS = "row long, doc_id long, n_tokens long, n_known long, base double, score double"


class Weights:
    """What each n-gram of a cell adds to the score of a text."""

    def __init__(self, grams: np.ndarray, total: int) -> None:
        longer = grams[2] != 0
        u, v, w, n, a, b, _ = grams[:, longer]
        own = grams[:, ~longer]
        self.pairs, self.triples = Places(_keys(*own[:2])), Places(_keys(u, v, w))
        at = self.pairs.of(_keys(u, v))
        share, shorter = (n - DISCOUNT) / own[3][at], (a - DISCOUNT) / b
        left, taken = (np.maximum(1 - np.bincount(at, weights=x, minlength=own.shape[1]), _LEAST_LEFT) for x in (share, shorter))
        failures = np.log10(left) - np.log10(taken)
        self.arcs = np.append(np.log10(share) - np.log10(shorter) - failures[at], 0.0)
        _, v, _, n, a, b, failure = own
        single, failure = v == 0, failure.view(np.float64)
        bases = np.where(single, np.log10(n + 1), 0.0)
        weights = failures + np.where(single, bases + failure,
                                      np.log10((n - DISCOUNT) / np.maximum(a, 1)) - np.log10((b + 1) / total) - failure)
        # Place -1, that of unknown n-grams, is the last one.
        self.known, self.bases, self.weights = np.append(single, False), np.append(bases, 0.0), np.append(weights, 0.0)

    def sums(self, u: np.ndarray, v: np.ndarray, w: np.ndarray, row: np.ndarray) -> pa.RecordBatch:
        """Sums by row over the n-grams of texts."""
        order = _order(mix(row.view(np.uint64)))
        first = _starts(row[order])
        at = self.pairs.of(_keys(u, v))
        score = self.weights[at] + self.arcs[self.triples.of(_keys(u, v, w))]
        known, base, score = (np.add.reduceat(x[order], first) for x in (self.known[at].astype(np.int64), self.bases[at], score))
        none = np.zeros(len(first), np.int64)
        return _sums(row[order[first]], none, none, none, known, base, score)


def _sums(row, doc_id, named, sizes, known, base, score) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(row), pa.array(doc_id, mask=named == 0), *map(pa.array, (sizes, known, base, score))],
                                      names=["row", "doc_id", "n_tokens", "n_known", "base", "score"])


def added_up(batches: Iterator[pa.RecordBatch], total: int) -> Iterator[pa.RecordBatch]:
    """Sums by row of the weights of n-grams, and what is known of whole rows; a row may come several times.

    Batches are in order of cell and kind.  The model of one cell is held at a time, and one stretch of the texts'
    n-grams, however often a pair of words comes.
    """
    messages = (m for batch in batches for m in zip(*(batch[c].to_pylist() for c in ("cell", "kind", "grams"))))
    for _, own in groupby(messages, itemgetter(0)):
        weights = None
        for kind, part in groupby(own, itemgetter(1)):
            if kind == _MODEL:
                weights = Weights(_unpacked([grams for *_, grams in part], 7), total)
            elif kind == _WHOLE:
                for *_, grams in part:
                    *columns, base, score = _unpacked([grams], 7)
                    yield _sums(*columns, base.view(np.float64), score.view(np.float64))
            elif weights:
                for columns in _held(_unpacked([grams], 4) for *_, grams in part):
                    yield weights.sums(*columns)


def lm_scores(documents: DataFrame, learn_from: Column) -> DataFrame:
    """Score every row of documents (doc_id, text) with a model learned from the rows where ``learn_from`` holds.

    Returns doc_id, n_tokens, n_known (tokens seen in learning), train_tokens, base_score (log10 probability by
    add-one word frequencies) and score (by the automaton).
    """
    spark = documents.sparkSession
    ensure_importable(spark)
    folder, share = new_run_dir(spark, "ngrams"), spark.sparkContext.broadcast
    texts = documents.where(learn_from)
    counts = stored(word_counts(texts), f"{folder}/counts")
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    total, cells = tokens + distinct + 1, max(CELLS, tokens // CELL_TOKENS)
    frequent = counts.where(F.col("n") >= _least_numbered(counts)).toArrow()
    numbers = share(Numbers(frequent["word"].to_numpy().view(np.uint64), frequent["n"].to_numpy()))

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [pa.array(numbers.value.of(batch["word"].to_numpy().view(np.uint64))), batch["n"]], names=["u", "n"])

    grams = stored(count_ngrams(texts, numbers, cells), f"{folder}/grams", STORING)
    single, longer = with_shorter(grams, counts.mapInArrow(numbered, "u long, n long"), total, folder)
    known = single.where("u > 0").toArrow().sort_by("u")
    known = share(tuple(np.append(0.0, known[c].to_numpy()) for c in ("base", "failure")))
    unseen = -float(np.log10(total))
    none = F.lit(0).cast("long")
    rare = single.where("u < 0").select("u", *(none.alias(c) for c in "vw"), "n", *(none.alias(c) for c in "ab"), "failure")

    def model(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["u", "v", "w", "n", "a", "b", "failure"]
        for columns in _held([batch[c].to_numpy().view(np.int64) for c in names] for batch in batches):
            yield _sent(cells, columns, _MODEL)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole: list[pa.RecordBatch] = []
        for columns in _held(parts(batches, whole)):
            yield _sent(cells, columns, _TEXT)
            yield from whole
            whole.clear()
        yield from whole

    def parts(batches: Iterator[pa.RecordBatch], whole: list[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
        """Words and row of each n-gram; what is known of whole rows is added to ``whole``."""
        bases, failures = known.value
        for batch in batches:
            rows, named = batch["row"].to_numpy(), batch["doc_id"].is_valid().to_numpy(zero_copy_only=False).astype(np.int64)
            ids = batch["doc_id"].fill_null(0).to_numpy()
            for first, keys, bounds in _tokens(batch["text"]):
                own = numbers.value.of(keys)
                at, u, v, w = _triples(own, bounds)
                sizes = np.diff(bounds)
                here, row = slice(first, first + len(sizes)), np.repeat(rows[first:first + len(sizes)], sizes)
                seldom = own < 0
                none = np.zeros(seldom.sum(), np.int64)
                places = np.where(seldom, 0, own)
                base = np.where(seldom, unseen, bases[places])
                add = lambda values: np.add.reduceat(values, bounds[:-1])
                whole.append(_messages([-1 - int(rows[first])], _WHOLE, [_packed(
                    [rows[here], ids[here], named[here], sizes, add((~seldom).astype(np.int64)),
                     add(base).view(np.int64), add(base + failures[places]).view(np.int64)])]))
                yield [np.append(u, own[seldom]), np.append(v, none), np.append(w, none), np.append(row[at], row[seldom])]

    schema = "cell long, kind long, grams binary"
    sent = documents.select("doc_id", "text").withColumn("row", F.monotonically_increasing_id()).mapInArrow(read, schema)
    arcs = stored(rare.unionByName(longer).mapInArrow(model, schema), f"{folder}/model", STORING)
    added = (F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base", "score"))
    sums = (sent.unionByName(arcs).repartition("cell").sortWithinPartitions("cell", "kind")
            .mapInArrow(lambda batches: added_up(batches, total), _SUMS)
            .groupBy("row").agg(F.max("doc_id").alias("doc_id"), *added))
    return stored(sums, f"{folder}/scores", STORING).select(
        "doc_id", "n_tokens", "n_known", F.lit(int(tokens)).cast("long").alias("train_tokens"),
        F.col("base").alias("base_score"), "score")
