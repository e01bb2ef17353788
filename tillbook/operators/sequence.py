"""Order-dependent helpers that avoid a single-partition window.

``lag(...) OVER (ORDER BY id)`` or ``row_number() OVER (ORDER BY seq)`` with no
PARTITION BY moves the whole table into one task.  Here rows are cut into
contiguous ranges of the order key (buckets), the window runs per bucket, and
only one summary row per bucket -- its last row or its row count -- crosses
bucket borders.  The bucket summaries are the only single-partition step and
hold ``rows / rows_per_bucket`` rows.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Target rows per bucket; a bucket is one window partition.
ROWS_PER_BUCKET = 2_000_000
#: The same where rows are only numbered or see the row before them: a task of a large table gets several buckets at once.
ROWS_PER_SORT = 250_000
#: Partitions that buckets are dealt to, at most.  With more than 200, Spark holds all rows that a task sends in memory, to sort them.
MOST_PARTITIONS = 200
#: Keys that are sampled at a time to place borders, about, whatever the size of the table.
SAMPLED_KEYS = 200_000
#: Sampled keys a bucket needs for its size to be trusted.
KEYS_PER_BUCKET = 50

_BUCKET = "_bucket"


def with_borders(df: DataFrame, order_col: str, borders: list[float]) -> DataFrame:
    """Add ``_bucket``: how many of the rising ``borders`` are not above ``order_col``."""
    if not borders:
        return df.withColumn(_BUCKET, F.lit(0).cast("bigint"))
    cut = Bucketizer(splits=[-math.inf, *borders, math.inf], inputCol="_key", outputCol=_BUCKET, handleInvalid="keep")
    keyed = df.withColumn("_key", F.col(order_col).cast("double"))
    return cut.transform(keyed).drop("_key").withColumn(_BUCKET, F.col(_BUCKET).cast("bigint"))


def order_borders(df: DataFrame, order_col: str, rows_per_bucket: int) -> list[float]:
    """Keys that cut ``df`` into ranges of about ``rows_per_bucket`` rows.

    They are taken from a sample of bounded size.  Where a table is so large that the sample can't place all of them,
    ranges are counted, and those still too large are sampled and cut again.
    """
    rows = df.count()
    buckets = max(math.ceil(rows / rows_per_bucket), df.sparkSession.sparkContext.defaultParallelism, 1)
    most, borders, large = rows / buckets, [], {0: rows}
    while large and rows and buckets > 1:
        share = min(1.0, SAMPLED_KEYS / sum(large.values()))
        rest = with_borders(df.select(order_col), order_col, borders)
        if borders:
            rest = rest.where(F.col(_BUCKET).isin(list(large)))
        sampled = (rest.select(_BUCKET, F.col(order_col).cast("double").alias("key")).where("key IS NOT NULL")
                   .sample(share, seed=len(borders)).toPandas().sort_values("key"))
        cuts, trusted = set(borders), True
        for bucket, keys in sampled.groupby(_BUCKET)["key"]:
            wanted = math.ceil(large[bucket] / most)
            placed = min(wanted, max(2, len(keys) // KEYS_PER_BUCKET)) if share < 1 else wanted
            trusted = trusted and placed == wanted
            cuts |= {float(keys.iloc[i * len(keys) // placed]) for i in range(1, placed)}
        if trusted or len(cuts) == len(borders):
            return sorted(cuts)
        borders = sorted(cuts)
        sizes = with_borders(df.select(order_col), order_col, borders).groupBy(_BUCKET).count().where(F.col("count") > 2 * most)
        large = {r[_BUCKET]: r["count"] for r in sizes.collect()}
    return borders


def with_order_buckets(df: DataFrame, order_col: str, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Add ``_bucket``: ranges of ``order_col`` (monotone in it) with about as many rows each.

    The borders follow the keys' distribution, so outliers and gaps do not crowd the rows into a few buckets.
    """
    return with_borders(df, order_col, order_borders(df, order_col, rows_per_bucket))


def _dealt_buckets(df: DataFrame, order_col: str, rows_per_bucket: int) -> tuple[DataFrame, DataFrame]:
    """``df`` with ``_bucket``, as it is and dealt out by it.

    Each partition gets one bucket or, where there are more than ``MOST_PARTITIONS``, as many as the others, give or take one.
    """
    borders = order_borders(df, order_col, rows_per_bucket)
    cut = with_borders(df, order_col, borders).withColumn(_BUCKET, F.col(_BUCKET).cast("int"))
    return cut, cut.repartitionById(min(len(borders) + 1, MOST_PARTITIONS), F.col(_BUCKET))


def with_previous(df: DataFrame, order_col: str, cols: list[str], alias: str = "prev",
                  rows_per_bucket: int = ROWS_PER_SORT) -> DataFrame:
    """Add struct ``alias`` holding ``order_col`` and ``cols`` of the row just before, by ``order_col``.

    ``order_col`` must be unique.  The first row overall gets NULL.
    """
    packed = F.struct(F.col(order_col).alias(order_col), *[F.col(c).alias(c) for c in cols])
    b, dealt = _dealt_buckets(df, order_col, rows_per_bucket)
    within = dealt.withColumn("_within", F.lag(packed).over(Window.partitionBy(_BUCKET).orderBy(order_col)))
    # The last row of each bucket: a hash aggregate of the largest key, then a
    # broadcast semi join (one row per bucket) picks those rows out of the scan.
    last_keys = b.groupBy(_BUCKET).agg(F.max(order_col).alias(order_col))
    last = b.join(F.broadcast(last_keys), [_BUCKET, order_col], "left_semi").select(_BUCKET, packed.alias("_last"))
    # One row per bucket; ordering them needs a single small partition.
    carry = last.select(_BUCKET, F.lag("_last").over(Window.orderBy(_BUCKET)).alias("_carry"))
    return (within.join(F.broadcast(carry), _BUCKET, "left")
                  .withColumn(alias, F.coalesce("_within", "_carry"))
                  .drop("_within", "_carry", _BUCKET))


def with_row_numbers(df: DataFrame, order_cols: str | list[str], alias: str = "row_number", start: int = 1,
                     rows_per_bucket: int = ROWS_PER_SORT) -> DataFrame:
    """Add ``alias``: consecutive numbers from ``start`` in the order of ``order_cols``.

    The order must be total (the columns together unique).  Buckets are cut on
    the first column only, which must be integral; ties in it share a bucket,
    so ordering inside buckets by all columns gives the global order.
    """
    cols = [order_cols] if isinstance(order_cols, str) else list(order_cols)
    b, dealt = _dealt_buckets(df, cols[0], rows_per_bucket)
    numbered = dealt.withColumn("_rn", F.row_number().over(Window.partitionBy(_BUCKET).orderBy(*cols)))
    counts = b.groupBy(_BUCKET).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_BUCKET, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (numbered.join(F.broadcast(offsets), _BUCKET, "inner")
                    .withColumn(alias, (F.col("_offset") + F.col("_rn") + F.lit(start - 1)).cast("bigint"))
                    .drop("_rn", "_offset", _BUCKET))
