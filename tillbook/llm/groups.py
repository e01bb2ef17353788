"""Work on groups of rows that may be very large: bounded cells, streamed groups, connected components."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.session import new_run_dir

#: Whether Spark removes the shuffle files of a query when it ends.
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def saved(df: DataFrame) -> DataFrame:
    """The rows, kept as a table in the shared checkpoint folder: computed once, and whole after the loss of executors."""
    return stored(df, new_run_dir(df.sparkSession, "saved"))


def stored(df: DataFrame, path: str, settings: dict[str, str] | None = None) -> DataFrame:
    """The rows, written to ``path`` and read back; the shuffles behind them give back their disk at once.

    ``settings`` of the session hold while the rows are computed and written.
    """
    conf = df.sparkSession.conf
    wanted = {_CLEANUP: "true", **(settings or {})}
    before = {key: conf.get(key, None) for key in wanted}
    try:
        for key, value in wanted.items():
            conf.set(key, value)
        df.write.parquet(path)
    finally:
        for key, value in before.items():
            conf.unset(key) if value is None else conf.set(key, value)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cells(members: DataFrame, key: str, item: str, block: int) -> DataFrame:
    """Deal the items of each group into cells so that any two items of a group meet in one cell at least.

    A group of up to ``block`` items is one cell.  A larger one is cut into blocks by a hash of the item, with a
    cell for each pair of blocks, so no cell holds many more than two blocks.  Groups of one item are left out.
    """
    sizes = members.groupBy(key).agg(F.count(F.lit(1)).alias("_size")).where("_size > 1")
    blocks = F.ceil(F.col("_size") / F.lit(block)).cast("long")
    own = F.pmod(F.xxhash64(F.lit("block"), F.col(item)), F.col("_blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1))
    return (members.join(sizes, key).withColumn("_blocks", blocks).withColumn("_own", own).withColumn("_other", other)
            .withColumn("cell", F.xxhash64(key, F.least("_own", "_other"), F.greatest("_own", "_other")))
            .drop("_size", "_blocks", "_own", "_other", key))


def by_cell(rows: DataFrame, work: Callable[[pa.Table], pa.Table | None], schema: str) -> DataFrame:
    """Call ``work`` with the rows of each ``cell``; a task holds one cell and one Arrow batch at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch])
            keys = table["cell"].to_numpy()
            cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
            if held and held[-1]["cell"][-1].as_py() != keys[0]:
                cuts = np.concatenate([[0], cuts])
            done: list[pa.Table] = []
            at = 0
            for cut in cuts.tolist():
                whole = pa.concat_tables([*held, table.slice(at, cut - at)]) if held else table.slice(at, cut - at)
                held, at = [], cut
                if (out := work(whole)) is not None:
                    done.append(out)
            held.append(table.slice(at))
            if done:
                yield from pa.concat_tables(done).combine_chunks().to_batches()
        if held and (out := work(pa.concat_tables(held))) is not None:
            yield from out.combine_chunks().to_batches()

    return rows.repartition("cell").sortWithinPartitions("cell").mapInArrow(run, schema)


def forest(n: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> tuple[list[int], list[int]]:
    """Edges that connect what ``linked`` connects: at most n - 1 of them, however many pairs are linked.

    ``linked(i, others)`` tells which of the others are linked with i.
    """
    left, right = [], []
    rest = np.arange(n)
    while len(rest) > 1:
        queue, rest = [int(rest[0])], rest[1:]
        while queue and len(rest):
            i = queue.pop()
            hit = linked(i, rest)
            found = rest[hit].tolist()
            left += [i] * len(found)
            right += found
            queue += found
            rest = rest[~hit]
    return left, right


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for each node of the edges (a, b); a component is named by one of its nodes.

    Each round joins every node to the smallest of its neighbours and contracts the edges.  Nodes are hashes, so
    their order is random and the edges left shrink by a constant factor a round.
    """
    edges = saved(edges.select("a", "b").where("a <> b").distinct())
    labels = None
    while True:
        both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        parents = saved(both.groupBy("a").agg(F.least("a", F.min("b")).alias("parent")))
        if labels is None:
            labels = parents.select(F.col("a").alias("node"), F.col("parent").alias("component"))
        else:
            labels = saved(labels.join(parents.withColumnRenamed("a", "component"), "component", "left")
                           .select("node", F.coalesce("parent", "component").alias("component")))
        edges = saved(edges.join(parents, "a").select(F.col("parent").alias("p"), F.col("b").alias("a"))
                      .join(parents, "a").select(F.col("p").alias("a"), F.col("parent").alias("b"))
                      .where("a <> b").distinct())
        if edges.isEmpty():
            return labels
