"""Join of documents with alike word runs, by parity sketches.

Each distinct run of words flips one bit of a sketch, so two sketches differ in no more bits than their sets differ in
runs.  Alike sets differ in few runs; cut into more segments than that, their sketches must agree in some segment.
The agreeing segments, as hashes, bring documents together within bands of set sizes; whole sketches then rule out
most of the rest, and the sets themselves decide.

A document gives more segments than it needs, and may thus leave out its most frequent ones: of the segments two alike
documents share, the rarest always stays in both.  So a passage or phrase that many documents hold makes no large group.

Equal sets count as one throughout.  A document without words, or with a null text, is linked with nothing.  Rows that
share an id are told apart by what they say; rows without an id take part, too.  An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.groups import by_cell, connected_components, forest, saved
from tillbook.llm.textkeys import mix, shingles, words
from tillbook.session import ensure_importable

#: Runs of the sets that a task compares at once, about; larger groups are dealt out in pairs of blocks.
RUNS_PER_BLOCK = 1 << 20
#: Wanted documents are looked up by a broadcast table up to this number of rows, else by a shuffle.
FEW_ROWS = 200_000


def most_apart(sizes: np.ndarray, others: np.ndarray, percent: int) -> np.ndarray:
    """In how many runs two sets of these sizes may differ and still be the same to ``percent`` %."""
    return (sizes + others) * (100 - percent) // (100 + percent)


def spare_segments(size: int, percent: int) -> int:
    """Segments that a set gives beyond those it needs; never falls as sets grow."""
    return int(most_apart(size, size * 100 // percent, percent)) // 3 + 2


def segment_count(size: int, percent: int) -> int:
    """Segments that a set of this size gives: the most runs it can differ in, and one, and the spare ones."""
    return int(most_apart(size, size * 100 // percent, percent)) + 1 + spare_segments(size, percent)


def sketch(runs: np.ndarray) -> bytes:
    """Parities of a set, in one to two bits for each run."""
    bits = max(64, 1 << len(runs).bit_length())
    flips = np.bincount((runs & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(flips.astype(bool), bitorder="little").tobytes()


def segments(runs: np.ndarray, percent: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """(band, how many more may be left out, keys) of a set of sorted runs, for each band where it may find a partner.

    Bands double in size.  A set also enters the next band if a partner may lie there.  Segments without runs are the
    most frequent ones, so they are left out first.
    """
    size = len(runs)
    if not size or not most_apart(size, size * 100 // percent, percent):
        return  # only an equal set can be that similar
    given, spare = segment_count(size, percent), spare_segments(-(-size * percent // 100), percent)
    marks = mix(runs ^ np.uint64(percent))
    for band in range(size.bit_length(), (size * 100 // percent).bit_length() + 1):
        whole = segment_count((1 << band) - 1, percent)
        places = ((runs >> np.uint64(32)) * np.uint64(whole)) >> np.uint64(32)
        used = int(np.searchsorted(places, given))
        first = np.flatnonzero(np.concatenate([[True], places[1:used] != places[:used - 1]])) if used else np.zeros(0, np.int64)
        parities = np.zeros(given, np.uint64)
        if used:
            parities[places[first].astype(np.int64)] = np.bitwise_xor.reduceat(marks[:used], first)
        keys = mix(parities ^ mix(np.arange(given, dtype=np.uint64) + np.uint64(band << 40)))
        empty = np.ones(given, bool)
        empty[places[first].astype(np.int64)] = False
        out = np.flatnonzero(empty)[:spare]
        yield band, spare - len(out), np.delete(keys, out)


def _sets(texts: pa.Array, width: int) -> Iterator[tuple[np.ndarray, int | None]]:
    """Sorted distinct runs of each text, and a key of the whole set; no words, no key."""
    for _, keys, bounds in words(texts):
        runs, at = shingles(keys, bounds, width)
        for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
            own = np.unique(runs[a:b])
            total = np.array([np.add.reduce(mix(own ^ np.uint64(width))) + np.uint64(len(own))], np.uint64)
            yield own, int(mix(total).view(np.int64)[0]) if len(own) else None


def sketched(documents: DataFrame, width: int) -> DataFrame:
    """doc_id, text_key, n_shingles, set_key and sketch of each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(len(runs), key, sketch(runs) if len(runs) else None) for runs, key in _sets(batch["text"], width)]
            sizes, keys, bits = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_key"], pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()),
                 pa.array(bits, pa.binary())], names=["doc_id", "text_key", "n_shingles", "set_key", "sketch"])

    return documents.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        run, "doc_id long, text_key long, n_shingles long, set_key long, sketch binary")


def shared_segments(documents: DataFrame, width: int, percent: int) -> DataFrame:
    """(set_key, group) for the groups of sets that agree in a segment, each group named once.

    A task gives each distinct set once, so copies of one text don't fill a group.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            own, bands, keys = [], [], []
            for runs, key in _sets(batch["text"], width):
                if key is None or key in seen:
                    continue
                seen.add(key)
                for band, spare, found in segments(runs, percent):
                    own.append(key)
                    bands.append(band << 32 | spare)
                    keys.append(found.view(np.int64))
            ends = np.concatenate([[0], np.cumsum([len(k) for k in keys])]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(own, pa.int64()), pa.array(bands, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int64), *keys])))],
                names=["set_key", "band", "segments"])

    # ``band`` holds the number of segments that may still be left out in its lower half.
    given = (documents.select("text").mapInArrow(run, "set_key long, band long, segments array<long>")
             .select("set_key", "band", F.explode("segments").alias("segment")))
    given = given.repartition("segment").dropDuplicates(["segment", "set_key"])
    within = Window.partitionBy("segment")
    shared = given.withColumn("size", F.count(F.lit(1)).over(within)).where("size > 1")
    frequent = F.row_number().over(Window.partitionBy("set_key", "band").orderBy(F.desc("size"), "segment"))
    rare = shared.withColumn("place", frequent).where(F.col("place") > F.col("band").bitwiseAND(0xFFFFFFFF))
    # Groups with the same members need to be looked at once only.
    members = F.bit_xor(F.xxhash64("set_key")).over(within)
    return (rare.withColumn("size", F.count(F.lit(1)).over(within)).withColumn("group", members).where("size > 1")
            .select("set_key", "group").distinct())


def _dealt(members: DataFrame, group: str) -> DataFrame:
    """Deal the sets of each group into cells of about two blocks, so that any two sets of a group meet in a cell.

    Long sets count for more, so a cell's room is bounded by runs.
    """
    sizes = members.groupBy(group).agg(F.count(F.lit(1)).alias("_n"), F.ceil(
        F.sum("n_shingles") / F.lit(RUNS_PER_BLOCK)).alias("_blocks")).where("_n > 1").drop("_n")
    block = F.pmod(F.xxhash64(F.lit("block"), "set_key"), F.col("_blocks"))
    return (members.join(sizes, group).withColumn("_own", block)
            .withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1)))
            .withColumn("cell", F.xxhash64(group, F.least("_own", "_other"), F.greatest("_own", "_other")))
            .drop("_blocks", "_own", "_other", group))


def _alike(percent: int):
    """Links between sets whose sketches differ in no more bits than alike sets do in runs."""

    def work(cell: pa.Table) -> pa.Table | None:
        keys, sizes = cell["set_key"].to_numpy(), cell["n_shingles"].to_numpy()
        bits = [np.frombuffer(x, np.uint8) for x in cell["sketch"].to_pylist()]
        width = min(map(len, bits))
        # A sketch folds to half its length by adding its halves.
        bits = np.stack([np.bitwise_xor.reduce(b.reshape(-1, width), axis=0) for b in bits]).view(np.uint32)

        def linked(i: int, others: np.ndarray) -> np.ndarray:
            apart = np.bitwise_count(bits[others] ^ bits[i]).sum(axis=1, dtype=np.int64)
            return apart <= most_apart(sizes[i], sizes[others], percent)

        left, right = forest(len(keys), linked)
        return pa.table({"a": keys[left], "b": keys[right]}) if left else None

    return work


def _same(percent: int):
    """Links between sets that really have 100 * intersection >= percent * union."""

    def work(cell: pa.Table) -> pa.Table | None:
        keys = cell["set_key"].to_numpy()
        sets = [np.frombuffer(x, np.uint64) for x in cell["runs"].to_pylist()]
        sizes = np.array([len(x) for x in sets])
        distinct, codes = np.unique(np.concatenate(sets), return_inverse=True)
        starts = np.concatenate([[0], np.cumsum(sizes)])
        own = np.zeros(len(distinct), bool)

        def linked(i: int, others: np.ndarray) -> np.ndarray:
            mine = codes[starts[i]:starts[i + 1]]
            own[mine] = True
            counts = np.concatenate([[0], np.cumsum(own[codes])])
            own[mine] = False
            common = (counts[starts[1:]] - counts[starts[:-1]])[others]
            return 100 * common >= percent * (sizes[i] + sizes[others] - common)

        left, right = forest(len(sets), linked)
        return pa.table({"a": keys[left], "b": keys[right]}) if left else None

    return work


def _with_runs(documents: DataFrame, members: DataFrame, width: int) -> DataFrame:
    """set_key, cell and all runs, from one document of each member set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[tuple[int, int]] = set()
        for batch in batches:
            kept, found = [], []
            wanted, cells = batch["set_key"].to_pylist(), batch["cell"].to_pylist()
            for i, (runs, key) in enumerate(_sets(batch["text"], width)):
                if key == wanted[i] and (key, cells[i]) not in seen:  # rows without an id may repeat
                    seen.add((key, cells[i]))
                    kept.append(i)
                    found.append(runs.tobytes())
            rows = pa.array(kept, pa.int64())
            yield pa.RecordBatch.from_arrays([batch["set_key"].take(rows), batch["cell"].take(rows), pa.array(found, pa.binary())],
                                             names=["set_key", "cell", "runs"])

    wanted = saved(members.select("set_key", "cell", F.col("doc_id").alias("_id"), F.col("text_key").alias("_text")))
    if wanted.count() <= FEW_ROWS:
        wanted = F.broadcast(wanted)
    texts = documents.select("doc_id", "text").join(
        wanted, (F.xxhash64("text") == F.col("_text")) & F.col("doc_id").eqNullSafe(F.col("_id")))
    return texts.select("text", "set_key", "cell").mapInArrow(run, "set_key long, cell long, runs binary")


def _least(*columns: str) -> Column:
    """The row with the smallest id, one without an id only if there is no other."""
    return F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), *columns))


def linked_documents(documents: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """Link documents (doc_id, text) whose sets of ``width``-word runs have a Jaccard similarity of ``percent`` %.

    Returns doc_id, n_shingles, set_key (equal for equal sets) and component_id (the smallest doc_id reachable over links)
    for each row.
    """
    ensure_importable(documents.sparkSession)
    rows = saved(sketched(documents, width))
    sets = saved(rows.where("set_key is not null").groupBy("set_key").agg(
        F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch"), _least("doc_id", "text_key").alias("least"))
        .select("set_key", "n_shingles", "sketch", "least.doc_id", "least.text_key"))
    groups = saved(shared_segments(documents, width, percent))
    proposed = _dealt(groups.join(sets.select("set_key", "n_shingles"), "set_key"), "group").drop("n_shingles")
    candidates = connected_components(by_cell(
        proposed.join(sets.select("set_key", "n_shingles", "sketch"), "set_key"), _alike(percent), "a long, b long"))
    members = sets.drop("sketch").join(candidates.withColumnRenamed("node", "set_key"), "set_key")
    found = connected_components(by_cell(_with_runs(documents, _dealt(members, "component"), width), _same(percent), "a long, b long"))
    named = sets.select("set_key", "doc_id").join(found.withColumnRenamed("node", "set_key"), "set_key")
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    joined = named.join(smallest, "component").select("set_key", "component_id")
    alone = sets.select("set_key", "doc_id").join(joined, "set_key", "left").select(
        "set_key", F.coalesce("component_id", "doc_id").alias("component_id"))
    return rows.drop("sketch", "text_key").join(alone, "set_key", "left").select(
        "doc_id", "n_shingles", "set_key", F.coalesce("component_id", "doc_id").alias("component_id"))
