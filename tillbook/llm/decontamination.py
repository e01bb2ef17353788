"""Benchmark items inside documents, by MinHash containment search over windows of fitting sizes.

Items are partitioned by the size of their shingle sets.  For each partition the documents are read through
overlapping windows of about that size, so an item and the window around it are similar sets, however long the
document is.  A window and an item that agree in one of the minima are a candidate pair, and the item's shingles are
then looked up in the whole document.

An item without words is contained in nothing.  One of fewer words than a shingle is one short run, which only a text
of just these words holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.groups import saved
from tillbook.llm.textkeys import mix, shingles, words
from tillbook.session import ensure_importable

#: Minima for each window.  The least similar window that can hold an item agrees in none with a chance of 1e-4.
HASHES = 32
#: Most shingles of items that one pass over the documents looks for; with more, there are more passes.
ITEM_SHINGLES = 4_000_000

_FACTORS = mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)


def _stretches(bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of stretches of ``size`` within each document, and the number of each document's first one."""
    counts = -(-np.diff(bounds) // size)
    ends = np.concatenate([[0], np.cumsum(counts)])
    return np.repeat(bounds[:-1] - ends[:-1] * size, counts) + np.arange(ends[-1]) * size, ends


class Items:
    """Items of one pass, partitioned by size, with their minima as an index."""

    def __init__(self, numbers: list[int], sets: list[np.ndarray]) -> None:
        self.numbers, self.sets = numbers, sets
        sizes = np.array([len(s) for s in sets])
        classes = np.ceil(np.log2(sizes)).astype(int)
        #: By partition: stretches of half its largest size, three of which make a window.
        self.parts = []
        for c in np.unique(classes).tolist():
            own = np.flatnonzero(classes == c)
            minima = []
            for factor in _FACTORS:
                values = np.array([(sets[i] * factor).min() for i in own], np.uint64)
                order = np.argsort(values)
                low = np.zeros(1 << 16, bool)
                low[(values & np.uint64(0xFFFF)).astype(np.int64)] = True
                minima.append((values[order], own[order], low))
            self.parts.append((max(1, (1 << c) // 2), minima))

    def candidates(self, runs: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Distinct (document, item) pairs that agree in a minimum."""
        found = [np.zeros((0, 2), np.int64)]
        if not len(runs):
            return found[0]
        finest, first = _stretches(bounds, self.parts[0][0])
        layouts = []
        for size, _ in self.parts:
            starts, ends = _stretches(first, size // self.parts[0][0])
            last = np.repeat(ends[1:] - 1, np.diff(ends))
            at = np.arange(len(starts))
            layouts.append((starts, np.minimum(at + 1, last), np.minimum(at + 2, last),
                            np.repeat(np.arange(len(ends) - 1), np.diff(ends))))
        for k, factor in enumerate(_FACTORS):
            fine = np.minimum.reduceat(runs * factor, finest)
            for (_, minima), (starts, second, third, owners) in zip(self.parts, layouts):
                least = np.minimum.reduceat(fine, starts)
                least = np.minimum(np.minimum(least, least[second]), least[third])
                values, items, low = minima[k]
                at = np.flatnonzero(low[(least & np.uint64(0xFFFF)).astype(np.int64)])
                a, b = np.searchsorted(values, least[at]), np.searchsorted(values, least[at], "right")
                for i in np.flatnonzero(b > a).tolist():
                    found.append(np.stack([np.full(b[i] - a[i], owners[at[i]]), items[a[i]:b[i]]], axis=1))
        return np.unique(np.concatenate(found), axis=0)


def _item_sets(items: DataFrame, width: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = []
            for _, keys, bounds in words(batch["text"]):
                runs, at = shingles(keys, bounds, width)
                sets += [np.unique(runs[a:b]) for a, b in zip(at[:-1], at[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch["item_id"], pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([s.tobytes() for s in sets], pa.binary())], names=["item_id", "n", "runs"])

    return items.select("item_id", "text").mapInArrow(run, "item_id long, n long, runs binary").where("n > 0")


def contained_items(documents: DataFrame, items: DataFrame, percent: int = 80, width: int = 5,
                    key: str = "doc_id") -> DataFrame:
    """(doc_id, item_id, item_shingles, shared) where a document holds ``percent`` % of an item's shingles or more.

    ``key`` names the column that identifies a document.
    """
    spark = documents.sparkSession
    ensure_importable(spark)
    sets = saved(_item_sets(items, width))
    passes = max(1, -(-(sets.agg(F.sum("n")).first()[0] or 0) // ITEM_SHINGLES))
    found = None
    for number in range(passes):
        rows = sets.where(F.pmod(F.xxhash64("runs"), F.lit(passes)) == number).toArrow()
        if not len(rows):
            continue
        shared = spark.sparkContext.broadcast(
            Items(rows["item_id"].to_pylist(), [np.frombuffer(x, np.uint64) for x in rows["runs"].to_pylist()]))

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index = shared.value
            for batch in batches:
                out = []
                for first, keys, bounds in words(batch["text"]):
                    runs, at = shingles(keys, bounds, width)
                    held, own = -1, None
                    for d, i in index.candidates(runs, at).tolist():
                        if d != held:
                            held, own = d, np.unique(runs[at[d]:at[d + 1]])
                        item = index.sets[i]
                        where = np.minimum(np.searchsorted(own, item), len(own) - 1)
                        common = int((own[where] == item).sum())
                        if 100 * common >= percent * len(item):
                            out.append((first + d, index.numbers[i], len(item), common))
                columns = list(zip(*out)) or [[]] * 4
                yield pa.RecordBatch.from_arrays(
                    [batch[key].take(pa.array(columns[0], pa.int64())), *(pa.array(c, pa.int64()) for c in columns[1:])],
                    names=[key, "item_id", "item_shingles", "shared"])

        kind = documents.schema[key].dataType.simpleString()
        part = documents.select(key, "text").mapInArrow(
            run, f"`{key}` {kind}, item_id long, item_shingles long, shared long")
        found = part if found is None else found.union(part)
    if found is None:
        return documents.select(key, *(F.lit(0).cast("long").alias(c) for c in ("item_id", "item_shingles", "shared"))).limit(0)
    return found
