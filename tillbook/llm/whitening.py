"""Embedding whitening by an incremental eigendecomposition.

Vectors become whole numbers, so their count and sums are exact.  Each task then keeps the spectrum of its centred
vectors and updates it by one rank at a time: the new eigenvalues are the roots of a secular equation, after those
that don't change (or coincide) have been deflated.  The spectra of tasks are combined in a tree, each adding its
eigenvectors to the next by further updates of rank one.  At the end, passes over the data measure the covariance in
the basis found and rotate it until it is diagonal (Rayleigh-Ritz).

Vectors that are null or empty, or hold null, non-finite or huge entries, take no part; nor do those whose length isn't
the most frequent one.  Components without variance are left out.  An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.groups import by_cell, saved
from tillbook.session import ensure_importable

#: Whole numbers are floor(SCALE * entry) + OFFSET.
SCALE, OFFSET = 64, 1_000_000
#: Entries from this size on are treated like infinite ones, which keeps all sums within 64 bits.
HUGE = 2.0 ** 24
#: Spectra that one task combines.
FAN_IN = 16
#: A component needs this share of the greatest variance at least.
LEAST_VARIANCE = 1e-11
#: Rotations end once scaled covariances are this close to the identity.
DIAGONAL, MOST_ROTATIONS = 1e-10, 4
_EPS = np.finfo(float).eps


def whole_numbers(vectors: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of the usable vectors with ``length`` entries, and their whole numbers."""
    rows = np.flatnonzero(pc.fill_null(pc.equal(pc.list_value_length(vectors), length), False).to_numpy(zero_copy_only=False))
    entries = pc.list_flatten(vectors.take(pa.array(rows))).cast(pa.float64())
    entries = pc.fill_null(entries, float("nan")).to_numpy(zero_copy_only=False).reshape(-1, length)
    usable = (np.abs(entries) < HUGE).all(axis=1)
    return rows[usable], np.floor(SCALE * entries[usable]).astype(np.int64) + OFFSET


def deflated(values: np.ndarray, basis: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Rotate eigenvectors that share an eigenvalue so that one of them carries all weight; tell which still have one."""
    least = 8 * _EPS * max(float(values[-1]), float(weights @ weights))
    live = np.abs(weights) * np.linalg.norm(weights) > least
    weights[~live] = 0
    places = np.flatnonzero(live).tolist()
    for i, j in zip(places, places[1:]):
        size = np.hypot(weights[i], weights[j])
        c, s = weights[j] / size, weights[i] / size
        if abs((values[j] - values[i]) * c * s) <= least:
            weights[i], weights[j], live[i] = 0, size, False
            basis[:, [i, j]] = basis[:, [i, j]] @ np.array([[c, s], [-s, c]])
            values[i], values[j] = values[i] * c * c + values[j] * s * s, values[i] * s * s + values[j] * c * c
    return live


def secular_roots(poles: np.ndarray, squares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The roots of 1 + sum(squares / (poles - root)) = 0, one above each pole, and each pole minus each root.

    Roots are held as distances from the nearer pole, so that small differences stay exact.
    """
    tops = np.append(poles[1:], poles[-1] + squares.sum())
    middle = (poles + tops) / 2
    above = 1 + (squares / (poles - middle[:, None])).sum(axis=1) < 0  # the root lies in the upper half
    above[-1] = False
    origin = np.where(above, tops, poles)
    gaps = poles - origin[:, None]
    low, high = np.where(above, middle - tops, 0.0), np.where(above, 0.0, middle - poles)
    high[-1] = squares.sum()
    with np.errstate(divide="ignore", invalid="ignore"):
        for _ in range(60):
            at = (low + high) / 2
            short = 1 + (squares / (gaps - at[:, None])).sum(axis=1) < 0
            low, high = np.where(short, at, low), np.where(short, high, at)
    # The end of the bracket that is no pole.
    at = np.where(above, low, high)
    return origin + at, (gaps - at[:, None]).T


def add_rank_one(values: np.ndarray, basis: np.ndarray, vector: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rising eigenvalues and eigenvectors (columns) of basis * diag(values) * basis' + vector * vector'."""
    values, basis, weights = values.copy(), basis.copy(), basis.T @ vector
    if not weights.any():
        return values, basis
    live = deflated(values, basis, weights)
    k = int(live.sum())
    if k:
        order = np.flatnonzero(live)[np.argsort(values[live], kind="stable")]
        poles = values[order]
        roots, below = secular_roots(poles, weights[order] ** 2)
        # Weights for which these roots are exact keep the eigenvectors orthogonal.
        apart = poles - poles[:, None]
        i, j = np.indices((k, k))
        factors = np.ones((k, k))
        factors[j < i] = (-below)[j < i] / apart[j < i]
        upper = j > i
        factors[upper] = (-below)[i[upper], j[upper] - 1] / apart[upper]
        exact = np.sqrt(np.abs(np.prod(factors, axis=1) * below[:, -1])) * np.sign(weights[order])
        turned = exact[:, None] / below
        basis[:, order] = basis[:, order] @ (turned / np.linalg.norm(turned, axis=0))
        values[order] = roots
    order = np.argsort(values, kind="stable")
    return values[order], basis[:, order]


def _packed(*arrays: np.ndarray) -> bytes:
    return b"".join(np.ascontiguousarray(a, np.float64).tobytes() for a in arrays)


def _unpacked(column: pa.ChunkedArray, length: int) -> list[np.ndarray]:
    return [np.frombuffer(x, np.float64).reshape(-1, length) for x in column.to_pylist()]


def _combined(parts: DataFrame, length: int, join: Callable[[list[np.ndarray]], np.ndarray]) -> np.ndarray:
    """Join the matrices of all tasks in a tree, ``FAN_IN`` at a time; the last one is small and goes to the driver."""

    def work(cell: pa.Table) -> pa.Table:
        return pa.table({"part": [min(cell["part"].to_pylist()) // FAN_IN], "matrix": [_packed(join(_unpacked(cell["matrix"], length)))]})

    while True:
        parts = saved(by_cell(parts.withColumn("cell", F.floor(F.col("part") / FAN_IN)), work, "part long, matrix binary"))
        if len(parts.select("part").take(2)) == 1:
            return np.frombuffer(bytes(parts.first()["matrix"]), np.float64).reshape(-1, length)


def _by_task(vectors: DataFrame, length: int, mean: np.ndarray, start: np.ndarray,
             add: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """(part, matrix) of each task: ``start``, changed by ``add`` with each batch of centred vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matrix, seen = start, False
        for batch in batches:
            x = whole_numbers(batch["vector"], length)[1]
            if len(x):
                matrix, seen = add(matrix, x - mean), True
        if seen:
            yield pa.RecordBatch.from_pydict({"part": [TaskContext.get().partitionId()], "matrix": [_packed(matrix)]})

    return vectors.select("vector").mapInArrow(run, "part long, matrix binary")


def _add_vectors(spectrum: np.ndarray, centred: np.ndarray) -> np.ndarray:
    """Update a spectrum (a row of eigenvalues above the eigenvectors) with the scatter of centred vectors.

    Their triangular factor has the same scatter in no more rows than there are dimensions, so a batch costs that many
    updates at most, however many vectors it has.
    """
    values, basis = spectrum[0], spectrum[1:]
    for row in np.linalg.qr(centred, mode="r"):
        values, basis = add_rank_one(values, basis, row)
    return np.vstack([values, basis])


def _join_spectra(spectra: list[np.ndarray]) -> np.ndarray:
    values, basis = spectra[0][0], spectra[0][1:]
    for other in spectra[1:]:
        for vector in (other[1:] * np.sqrt(np.maximum(other[0], 0))).T:
            values, basis = add_rank_one(values, basis, vector)
    return np.vstack([values, basis])


def moments(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """How many usable vectors of the most frequent length there are (of equal ones the greatest), and their exact sums."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length in pc.unique(pc.list_value_length(batch["vector"])).drop_null().to_pylist():
                if length and len(x := whole_numbers(batch["vector"], length)[1]):
                    yield pa.RecordBatch.from_pydict({"length": [length], "n": [len(x)], "sums": [x.sum(axis=0).tolist()]})

    sums = saved(vectors.select("vector").mapInArrow(run, "length long, n long, sums array<long>")
                 .select("length", "n", F.posexplode("sums").alias("dimension", "total"))
                 .groupBy("length", "dimension").agg(F.sum("n").alias("n"), F.sum("total").alias("total")))
    most = sums.where("dimension = 0").orderBy(F.desc("n"), F.desc("length")).first()
    if most is None:
        return 0, np.zeros(0, np.int64)
    totals = sums.where(F.col("length") == most["length"]).orderBy("dimension").select("total").toArrow()
    return most["n"], totals["total"].to_numpy()


def principal_axes(vectors: DataFrame, n: int, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Falling variances along the principal axes, the axes (columns), and the covariance measured between them."""
    length, mean = len(sums), sums / n
    start = np.vstack([np.zeros(length), np.eye(length)])
    axes = _combined(_by_task(vectors, length, mean, start, _add_vectors), length, _join_spectra)[1:][:, ::-1]
    for rotations in range(MOST_ROTATIONS + 1):
        basis = axes

        def add(scatter: np.ndarray, centred: np.ndarray) -> np.ndarray:
            along = centred @ basis
            return scatter + along.T @ along

        covariance = _combined(_by_task(vectors, length, mean, np.zeros((length, length)), add), length, sum) / n
        variances = np.diag(covariance)
        order = np.argsort(-variances, kind="stable")
        axes, variances, covariance = axes[:, order], variances[order], covariance[np.ix_(order, order)]
        rank = int((variances > LEAST_VARIANCE * variances[0]).sum())
        scales = np.sqrt(variances[:rank])
        apart = np.abs(covariance[:rank, :rank] / np.outer(scales, scales) - np.eye(rank)).max() if rank else 0
        if apart < DIAGONAL or rotations == MOST_ROTATIONS:
            break
        axes = axes @ np.linalg.eigh(covariance)[1][:, ::-1]
    return variances, axes, covariance


def _deviations(x: np.ndarray, n: int, sums: np.ndarray) -> list[int | None]:
    """sum((n * x - sums) ** 2) of each vector, exactly; null where 64 bits can't hold it."""
    apart = n * x - sums
    if not len(x) or float(np.abs(apart).max()) ** 2 * x.shape[1] < 2.0 ** 62:
        return (apart * apart).sum(axis=1).tolist()
    exact = (sum(v * v for v in row) for row in apart.tolist())
    return [v if v < 1 << 63 else None for v in exact]


def whiten(embeddings: DataFrame, components: int = 32, key: str = "vec_id", column: str = "embedding") -> DataFrame:
    """Project each vector on the first principal axes, scaled to unit variance.

    Returns for each vector and component (from 1, by falling variance): ``key``, component, n (vectors in the fit),
    deviation (squared distance from the mean, times n squared), whitened, explained (the component's share of all
    variance) and identity_error (the greatest difference of the whitened covariance from the identity).
    """
    ensure_importable(embeddings.sparkSession)
    vectors = embeddings.select(F.col(key).alias("key"), F.col(column).alias("vector"))
    kind = dict(vectors.dtypes)["key"]
    schema = (f"`{key}` {kind}, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    n, sums = moments(vectors)
    if not n:
        return embeddings.sparkSession.createDataFrame([], schema)
    variances, axes, covariance = principal_axes(vectors, n, sums)
    kept = min(components, int((variances > LEAST_VARIANCE * variances[0]).sum()))
    scales = np.sqrt(variances[:kept])
    explained = variances[:kept] / max(variances.sum(), _EPS)
    error = float(np.abs(covariance[:kept, :kept] / np.outer(scales, scales) - np.eye(kept)).max()) if kept else 0.0
    turn, mean = axes[:, :kept] / scales, sums / n

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, x = whole_numbers(batch["vector"], len(sums))
            repeated = np.repeat(np.arange(len(rows)), kept)
            yield pa.RecordBatch.from_arrays(
                [batch["key"].take(pa.array(rows[repeated], pa.int64())),
                 pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), len(rows))),
                 pa.array(np.full(len(repeated), n, np.int64)),
                 pa.array(_deviations(x, n, sums), pa.int64()).take(pa.array(repeated, pa.int64())),
                 pa.array(((x - mean) @ turn).ravel()), pa.array(np.tile(explained, len(rows))),
                 pa.array(np.full(len(repeated), error))],
                names=[key, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.mapInArrow(run, schema)
