"""Nearest neighbours over randomly rotated one-bit codes.

Each vector, less a common centre, is rotated at random and kept as the signs of its components, with its length and
the inner product of the signs and the vector itself.  Bit counts against a query's quantised components estimate
the distance, with an error bound.  Every vector whose bounds leave it a chance is then measured exactly.

Vectors and queries are dealt into blocks, and each pair of blocks is one task's work, whatever their numbers are.
Vectors that are null, zero, or hold null or non-finite components take no part; vectors of different length never
meet.  Of rows that share an id, the smallest vector counts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.groups import by_cell, saved
from tillbook.session import ensure_importable

VECTORS_PER_BLOCK = 16_384
QUERIES_PER_BLOCK = 1_024
#: Vectors that the common centre is fitted on, on average; every vector is indexed.
CENTRE_SAMPLE = 10_000
#: Width of the error bound in standard deviations.
BOUND = 3.0
#: Bits of a query's quantised components.
_BITS = 6


def rotation(size: int) -> np.ndarray:
    """A random rotation, the same in every task."""
    q, r = np.linalg.qr(np.random.RandomState(20).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


class Codes:
    """One-bit codes of the rows of a matrix."""

    def __init__(self, vectors: np.ndarray, centre: np.ndarray, turn: np.ndarray) -> None:
        self.size = vectors.shape[1]
        turned = (vectors - centre) @ turn
        self.lengths = np.linalg.norm(turned, axis=1)
        signs = turned > 0
        self.factors = np.abs(turned).sum(axis=1) / np.maximum(self.lengths, 1e-300) / self.size ** 0.5
        self.factors[self.lengths == 0] = 1
        packed = np.packbits(signs, axis=1)
        self.words = np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).view(np.uint64)
        self.ones = signs.sum(axis=1)

    def bounds(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lower and upper bounds of the squared distance from each row to a turned, centred query."""
        length = np.linalg.norm(query)
        unit = query / max(length, 1e-300)
        low, step = unit.min(), max(float(np.ptp(unit)), 1e-300) / ((1 << _BITS) - 1)
        levels = np.rint((unit - low) / step).astype(np.int64)
        planes = np.packbits((levels[None, :] >> np.arange(_BITS)[:, None] & 1).astype(bool), axis=1)
        planes = np.pad(planes, ((0, 0), (0, -planes.shape[1] % 8))).view(np.uint64)
        shared = sum((np.bitwise_count(self.words & plane).sum(axis=1, dtype=np.int64) << k) for k, plane in enumerate(planes))
        product = (2 * (low * self.ones + step * shared) - (low * self.size + step * levels.sum())) / self.size ** 0.5
        error = (np.sqrt(np.maximum(0, 1 - self.factors ** 2) / max(1, self.size - 1)) * BOUND + step) / self.factors
        middle, spread = self.lengths ** 2 + length ** 2, 2 * self.lengths * length
        cosine = product / self.factors
        return (middle - spread * np.minimum(1, cosine + error) - 1e-9 * middle,
                middle - spread * np.maximum(-1, cosine - error) + 1e-9 * middle)


def nearest(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int,
            centre: np.ndarray) -> list[tuple[int, int, float]]:
    """(query, vector, distance) of the k nearest rows to each query but itself, ties to smaller ids."""
    turn = rotation(vectors.shape[1])
    codes = Codes(vectors, centre, turn)
    out = []
    for own, query, turned in zip(query_ids.tolist(), queries, (queries - centre) @ turn):
        low, high = codes.bounds(turned)
        other = ids != own
        low[~other] = high[~other] = np.inf
        reach = np.partition(high, k - 1)[k - 1] if len(high) > k else np.inf
        found = np.flatnonzero((low <= reach) & other)
        exact = np.sqrt(((vectors[found] - query) ** 2).sum(axis=1))
        best = np.lexsort((ids[found], exact))[:k]
        out += [(own, i, d) for i, d in zip(ids[found[best]].tolist(), exact[best].tolist())]
    return out


def nearest_vectors(embeddings: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The k nearest vectors of embeddings (vec_id, embedding) for each row where ``is_query`` holds.

    Returns query_id, rank (from 1), vec_id and score (the Euclidean distance), fewer than k rows if there are fewer
    other vectors.  Rows without an id are left out.
    """
    spark = embeddings.sparkSession
    ensure_importable(spark)
    usable = F.expr("""vec_id is not null and embedding is not null
        and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))
        and exists(embedding, x -> x <> 0)""")
    vectors = saved(embeddings.withColumn("_query", is_query).where(usable).groupBy("vec_id")
                    .agg(F.min("embedding").alias("embedding"), F.max("_query").alias("query"))
                    .withColumn("size", F.size("embedding")))
    blocks, query_blocks = (max(1, -(-n // block)) for n, block in zip(
        vectors.agg(F.count(F.lit(1)), F.count(F.when(F.col("query"), 1))).first(), (VECTORS_PER_BLOCK, QUERIES_PER_BLOCK)))
    sample = vectors.where(F.pmod(F.xxhash64("vec_id", F.lit("centre")), F.lit(1 << 20)) < (1 << 20) * CENTRE_SAMPLE
                           / (blocks * VECTORS_PER_BLOCK))
    centres = {size: np.array(mean) for size, mean in (
        sample.select("size", F.posexplode("embedding")).groupBy("size", "pos").agg(F.avg("col").alias("mean"))
        .groupBy("size").agg(F.expr("transform(sort_array(collect_list(struct(pos, mean))), x -> x.mean)")).collect())}

    def block(count: int) -> Column:
        return F.pmod(F.xxhash64("vec_id", F.lit("block")), F.lit(count))

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))

    rows = (vectors.select("*", block(blocks).alias("_a"), every(query_blocks).alias("_b"), F.lit(False).alias("asks"))
            .union(vectors.where("query").select("*", every(blocks).alias("_a"), F.lit(0).alias("_b"), F.lit(True).alias("asks"))
                   .withColumn("_b", block(query_blocks)))
            .select("vec_id", "embedding", "asks", F.xxhash64("size", "_a", "_b").alias("cell")))

    def work(cell: pa.Table) -> pa.Table | None:
        ids, asks = cell["vec_id"].to_numpy(), cell["asks"].to_numpy()
        values = cell["embedding"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(ids), -1)
        if not asks.any() or asks.all():
            return None
        centre = centres.get(values.shape[1], np.zeros(values.shape[1]))
        found = nearest(ids[~asks], values[~asks], ids[asks], values[asks], k, centre)
        return pa.table({n: pa.array(c, t) for n, c, t in zip(
            ("query_id", "vec_id", "score"), zip(*found), (pa.int64(), pa.int64(), pa.float64()))}) if found else None

    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (by_cell(rows, work, "query_id long, vec_id long, score double")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
