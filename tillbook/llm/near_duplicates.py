"""Near-duplicate documents by HyperMinHash sketches, confirmed on whole shingle sets.

A document's distinct word runs are hashed once.  The hash picks one of 128 buckets, and each bucket keeps its
smallest value as leading-zero count plus mantissa bits: 16 bits a bucket.  Bands of five registers propose
groups, collision-corrected estimates cut them down to documents that may really be alike, and only those have
their sets compared.  Equal sets count as one throughout, and no step writes all pairs of a group.

Documents with no words or null text are linked with nothing.  Rows that share an id are told apart by what they
say.  Rows with a null id take part, too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.groups import by_cell, cells, connected_components, forest, saved
from tillbook.llm.textkeys import mix, shingles, words
from tillbook.session import ensure_importable

REGISTERS = 128
BAND = 5
BANDS = REGISTERS // BAND
#: Bits of the mantissa; two unlike sets agree in a register with a chance of about 0.17 / 2**MANTISSA.
MANTISSA = 10
#: Standard errors by which an estimate may fall short of the threshold before a pair is given up.
MARGIN = 4.0
#: Most documents a task compares at once are two such blocks.
BLOCK = 4096

#: For each bucket the order in which it looks for a filled one to copy from.
_DONORS = np.stack([np.concatenate([[i], order[order != i]]) for i in range(REGISTERS)
                    for order in [np.argsort(mix(np.arange(REGISTERS, dtype=np.uint64) + np.uint64(1 + i * REGISTERS)))]])


def sketch(runs: np.ndarray) -> np.ndarray:
    """Registers of a set of distinct, sorted 64-bit keys; empty buckets copy filled ones in a fixed random order."""
    buckets = (runs >> np.uint64(57)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], buckets[1:] != buckets[:-1]]))
    fraction, exponent = np.frexp((runs[first] << np.uint64(7)).astype(np.float64))
    registers = np.zeros(REGISTERS, np.uint16)
    steps = np.maximum(0, (fraction * 2 - 1) * (1 << MANTISSA)).astype(np.int64)
    registers[buckets[first]] = ((64 - exponent) << MANTISSA) + steps
    if len(first) < REGISTERS:
        filled = np.zeros(REGISTERS, bool)
        filled[buckets[first]] = True
        registers = registers[_DONORS[np.arange(REGISTERS), filled[_DONORS].argmax(axis=1)]]
    return registers


def estimates(registers: np.ndarray, sizes: np.ndarray, i: int, others: np.ndarray) -> np.ndarray:
    """Jaccard similarity of set i with others, less what unlike sets agree by chance."""
    n, m = float(sizes[i]), sizes[others].astype(np.float64)
    chance = 0.17 / (1 << MANTISSA) * 4 * n * m / (n + m) ** 2
    agree = (registers[others] == registers[i]).mean(axis=1)
    return (agree - chance) / (1 - chance)


def _text_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    for _, keys, bounds in words(column):
        runs, at = shingles(keys, bounds, width)
        for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
            yield np.unique(runs[a:b])


def _class_key(runs: np.ndarray) -> int:
    return int(mix(np.array([np.add.reduce(mix(runs)) + np.uint64(len(runs))], np.uint64)).view(np.int64)[0])


def sketches(documents: DataFrame, width: int) -> DataFrame:
    """doc_id, number of distinct runs, set key (null for no words) and registers of each row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, registers = [], [], []
            for runs in _text_sets(batch["text"], width):
                sizes.append(len(runs))
                keys.append(_class_key(runs) if len(runs) else None)
                registers.append(sketch(runs).tobytes() if len(runs) else None)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()), pa.array(registers, pa.binary())],
                names=["doc_id", "n_shingles", "set_key", "registers"])

    return documents.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_shingles long, set_key long, registers binary")


def _bands(sets: DataFrame) -> DataFrame:
    """(band, set_key) for each band of each set."""
    keys = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda b: F.xxhash64(
        b, F.substring("registers", b * BAND * 2 + 1, F.lit(BAND * 2))))
    return sets.select("set_key", F.explode(keys).alias("band"))


def _alike(lowest: float):
    """Edges among sets whose estimated similarity is ``lowest`` or more."""

    def work(cell: pa.Table) -> pa.Table | None:
        keys, sizes = cell["set_key"].to_numpy(), cell["n_shingles"].to_numpy()
        registers = np.frombuffer(b"".join(cell["registers"].to_pylist()), np.uint16).reshape(-1, REGISTERS)
        left, right = forest(len(keys), lambda i, others: estimates(registers, sizes, i, others) >= lowest)
        return pa.table({"a": keys[left], "b": keys[right]}) if left else None

    return work


def _confirmed(percent: int):
    """Edges among sets with 100 * intersection >= percent * union, counted on the whole sets."""

    def work(cell: pa.Table) -> pa.Table | None:
        keys = cell["set_key"].to_numpy()
        sets = [np.frombuffer(x, np.uint64) for x in cell["runs"].to_pylist()]
        sizes = np.array([len(x) for x in sets])
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        _, runs = np.unique(np.concatenate(sets), return_inverse=True)
        owners = np.repeat(np.arange(len(sets)), sizes)
        order = np.argsort(runs, kind="stable")
        holders = owners[order]
        at = np.concatenate([[0], np.cumsum(np.bincount(runs))])

        def linked(i: int, others: np.ndarray) -> np.ndarray:
            own = runs[bounds[i]:bounds[i + 1]]
            starts, counts = at[own], at[own + 1] - at[own]
            where = np.repeat(starts - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts) + np.arange(counts.sum())
            common = np.bincount(holders[where], minlength=len(sets))[others]
            return 100 * common >= percent * (sizes[i] + sizes[others] - common)

        left, right = forest(len(sets), linked)
        return pa.table({"a": keys[left], "b": keys[right]}) if left else None

    return work


def near_duplicate_groups(documents: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """Group documents (doc_id, text) linked by sets of ``width``-word runs with a Jaccard similarity of ``percent`` %.

    Returns doc_id, n_shingles, set_key, component_id (the smallest doc_id reachable over links) and kept (whether
    the document is that one) for each row.
    """
    ensure_importable(documents.sparkSession)
    lowest = percent / 100 - MARGIN * (percent / 100 * (1 - percent / 100) / REGISTERS) ** 0.5
    rows = saved(sketches(documents, width))
    sets = (rows.where("set_key is not null").groupBy("set_key")
            .agg(F.first("n_shingles").alias("n_shingles"), F.first("registers").alias("registers"),
                 F.min("doc_id").alias("doc_id")))
    sets = saved(sets)
    proposed = cells(_bands(sets), "band", "set_key", BLOCK).join(sets.drop("doc_id"), "set_key")
    groups = connected_components(by_cell(proposed, _alike(lowest), "a long, b long"))
    members = sets.select("set_key", "doc_id").join(groups.withColumnRenamed("node", "set_key"), "set_key")
    links = by_cell(_with_sets(documents, cells(members, "component", "set_key", BLOCK), width),
                    _confirmed(percent), "a long, b long")
    found = connected_components(links)
    smallest = (found.join(sets.select(F.col("set_key").alias("node"), "doc_id"), "node")
                .groupBy("component").agg(F.min("doc_id").alias("component_id")))
    named = (sets.select(F.col("set_key").alias("node"), "doc_id").join(found, "node", "left")
             .join(smallest, "component", "left")
             .select(F.col("node").alias("set_key"), F.coalesce("component_id", "doc_id").alias("component_id")))
    return (rows.drop("registers").join(named, "set_key", "left")
            .withColumn("component_id", F.coalesce("component_id", "doc_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def _with_sets(documents: DataFrame, members: DataFrame, width: int) -> DataFrame:
    """set_key, cell and the whole set of runs, from one document of each member set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = batch["set_key"].to_pylist()
            own = [(i, runs.tobytes()) for i, runs in enumerate(_text_sets(batch["text"], width))
                   if len(runs) and _class_key(runs) == wanted[i]]
            kept = pa.array([i for i, _ in own], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch["set_key"].take(kept), batch["cell"].take(kept), pa.array([x for _, x in own], pa.binary())],
                names=["set_key", "cell", "runs"])

    texts = documents.select("doc_id", "text")
    texts = texts.join(members.withColumnRenamed("doc_id", "_id"), F.col("doc_id").eqNullSafe(F.col("_id")))
    return texts.select("text", "set_key", "cell").mapInArrow(run, "set_key long, cell long, runs binary")
