"""The no-overdraw rule: an ordered fold over each product's requests.

Per product, requests are taken in arrival order.  An IN is accepted and adds
its quantity.  An OUT is accepted only when its quantity is at most the
current balance, and then subtracts it; a refused OUT leaves the balance as it
was.  Because a refusal changes every later decision, this is not a running
sum: for IN 10, OUT 15, OUT 8, OUT 2 a running sum refuses all three OUTs,
while the rule refuses only the first.

Plan: opening balances are unioned in as a first pseudo-request per product,
the union is hash-partitioned by product and sorted within partitions by
(product, order), and one ``mapInPandas`` pass folds each partition's Arrow
batches, carrying the running balance across batch boundaries.  Every column
of a request passes through the fold, so no join back is needed.  Memory per
task is one batch, however many requests a product has; products spread over
all tasks.

The requests of a very busy product are cut into ranges, which are replayed all
at once from guessed balances.  A replay also tells how far its guess may be off
without changing a decision.  A walk over these summaries, one row per range,
finds the ranges that started from a balance too far from the true one, and only
those run again.  So no task replays a whole busy product, refusals or not.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillbook.operators.sequence import _BUCKET, ROWS_PER_BUCKET, with_order_buckets
from tillbook.session import ensure_importable, work_root

_OPEN = "_opening"
_ELIGIBLE = "_eligible"
DECISIONS = T.StructType([
    T.StructField("accepted", T.BooleanType()),
    T.StructField("available", T.LongType()),
    T.StructField("balance_after", T.LongType()),
])
#: Most products whose requests are cut into ranges; any other one has less than a thousandth of all requests.
BUSIEST = 1000
_INTEGRAL = {T.LongType: "Int64", T.IntegerType: "Int32", T.ShortType: "Int16", T.ByteType: "Int8"}


def fold_decisions(batches: Iterator[pd.DataFrame], out_schema: T.StructType,
                   keys: Sequence[str] = ("product_id",)) -> Iterator[pd.DataFrame]:
    """Fold sorted request batches into decisions, passing every other column through.

    Rows arrive grouped by ``keys`` (a product, or one range of it) and ordered within them, each
    group's optional opening row (``_opening`` set) first.  Rows with
    ``_eligible`` false pass through undecided and leave the balance alone.
    """
    current = None
    balance = 0
    carried = [f.name for f in out_schema.fields if f.name not in DECISIONS.fieldNames()]
    for pdf in batches:
        products = list(zip(*(pdf[k].tolist() for k in keys)))
        kinds = pdf["type"].tolist()
        quantities = pdf["quantity"].tolist()
        eligible = pdf[_ELIGIBLE].tolist()
        opens = pdf[_OPEN].tolist()
        keep, accepted, available, after = [], [], [], []
        for i, (product, kind, qty, ok, opening) in enumerate(zip(products, kinds, quantities, eligible, opens)):
            if opening is not None and not pd.isna(opening):
                current, balance = product, int(opening)
                continue
            keep.append(i)
            if not ok:
                accepted.append(None), available.append(None), after.append(None)
                continue
            if product != current:
                current, balance = product, 0
            qty = int(qty)
            if kind == "IN":
                balance += qty
                accepted.append(True), available.append(None), after.append(balance)
            elif kind == "OUT" and qty <= balance:
                balance -= qty
                accepted.append(True), available.append(None), after.append(balance)
            else:
                accepted.append(False), available.append(balance), after.append(None)
        out = pdf.iloc[keep][carried].reset_index(drop=True)
        for field in out_schema.fields:
            dtype = _INTEGRAL.get(type(field.dataType))
            if dtype and field.name in carried:
                out[field.name] = out[field.name].astype(dtype)
        out["accepted"] = pd.array(accepted, dtype="boolean")
        out["available"] = pd.array(available, dtype="Int64")
        out["balance_after"] = pd.array(after, dtype="Int64")
        yield out


def guard_withdrawals(requests: DataFrame, opening: DataFrame | None = None, order: str = "seq",
                      eligible: Column | None = None, spread: int = 1024,
                      rows_per_range: int = ROWS_PER_BUCKET) -> DataFrame:
    """Decide ``requests`` (``product_id, <order>, type, quantity, ...``) under the no-overdraw rule.

    Returns every request with all its columns plus ``accepted``,
    ``available`` (the balance a refused request saw) and ``balance_after``
    (after an accepted one).  ``opening`` holds ``product_id, balance``;
    products without one start at 0.  Requests where ``eligible`` is false,
    or without product or quantity, pass through with NULL decisions; those
    without a product are spread over ``spread`` partitions instead of one.
    Types other than IN and OUT are refused.

    Products with more than ``rows_per_range`` requests are cut into ranges of
    about that size.
    """
    ensure_importable(requests.sparkSession)
    ok = F.col("product_id").isNotNull() & F.col("quantity").isNotNull()
    if eligible is not None:
        ok = ok & F.coalesce(eligible, F.lit(False))
    busy = [r["product_id"] for r in requests.where(ok).groupBy("product_id").count()
            .where(F.col("count") > rows_per_range).orderBy(F.desc("count")).limit(BUSIEST).collect()]
    if not busy:
        return _fold(requests, opening, order, ok, spread)
    cut = ok & F.coalesce(F.col("product_id").isin(busy), F.lit(False))
    started = opening.where(F.col("product_id").isin(busy)) if opening is not None else None
    return _fold(requests.where(~cut), opening, order, ok, spread).unionByName(
        _fold_ranges(requests.where(cut), started, order, spread, rows_per_range))


def _fold(requests: DataFrame, opening: DataFrame | None, order: str, ok: Column, spread: int,
          keys: Sequence[str] = ("product_id",)) -> DataFrame:
    """Decide the requests of each product, or of each combination of ``keys``, one after the other."""
    rows = requests.withColumn(_ELIGIBLE, ok).withColumn(_OPEN, F.lit(None).cast("bigint"))
    if opening is not None:
        opens = opening.select(*keys, F.lit(False).alias(_ELIGIBLE),
                               F.coalesce(F.col("balance"), F.lit(0)).cast("bigint").alias(_OPEN))
        rows = rows.unionByName(opens, allowMissingColumns=True)
    spread_key = F.coalesce(F.col("product_id"), -F.pmod(F.xxhash64(F.col(order)), F.lit(spread)) - F.lit(1))
    arranged = rows.repartition(spread_key, *keys[1:]).sortWithinPartitions(*keys, F.col(_OPEN).isNull(), F.col(order))
    out_schema = T.StructType(list(requests.schema.fields) + list(DECISIONS.fields))
    return arranged.mapInPandas(functools.partial(fold_decisions, out_schema=out_schema, keys=keys), out_schema)


def chain_ranges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Walk each product's ranges in order: the balance each one starts from, and whether it was replayed from a wrong one.

    A range replayed from ``start`` changed the balance by ``net``.  From a balance up to ``below`` lower or ``above``
    higher it decides the same, so its end just shifts.  Beyond that, its old end is the guess for what follows.
    """
    current, balance = None, 0
    for pdf in batches:
        balances, wrong = [], []
        for product, opening, start, net, below, above in zip(*(pdf[c].tolist() for c in (
                "product_id", "opening", "start", "net", "below", "above"))):
            if product != current:
                current, balance = product, int(opening)
            shift = balance - int(start)
            missed = (not pd.isna(below) and -shift > below) or (not pd.isna(above) and shift > above)
            balances.append(balance)
            wrong.append(missed)
            balance = int(start if missed else balance) + int(net)
        yield pdf[["product_id", _BUCKET]].assign(balance=balances, wrong=wrong)


def _fold_ranges(requests: DataFrame, opening: DataFrame | None, order: str, spread: int, rows_per_range: int) -> DataFrame:
    """Like ``_fold``, but each product's requests are decided in ranges, all at once, from guessed balances.

    A range that refuses nothing is decided by running sums; only others are replayed.  Ranges whose guess turns out to
    matter run again, until none is left.  The first of them always starts from the true balance, so each round settles
    one range of each product at least, and mostly all.
    """
    work_root(requests.sparkSession)
    keys = ["product_id", _BUCKET]
    quantity, out = F.col("quantity").cast("bigint"), F.col("type") == F.lit("OUT")
    change = F.when(out, -quantity).when(F.col("type") == F.lit("IN"), quantity).otherwise(F.lit(0))
    in_range = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    rows = with_order_buckets(requests, order, rows_per_range).withColumn("_running", F.sum(change).over(in_range)).checkpoint()
    ranges = rows.groupBy(*keys).agg(
        F.sum(change).alias("net"), F.min(F.when(out, F.col("_running"))).alias("lowest"),
        F.bool_and(F.coalesce(F.col("type").isin("IN", "OUT"), F.lit(False))).alias("plain"))
    started = (opening.select("product_id", F.col("balance").cast("bigint").alias("opening")) if opening is not None
               else ranges.select("product_id", F.lit(0).cast("bigint").alias("opening")).distinct())
    ranges = ranges.join(started, "product_id", "left").withColumn("opening", F.coalesce("opening", F.lit(0)))
    # The first guess: a running sum that is lifted whenever it would fall below zero.
    along = Window.partitionBy("product_id").orderBy(_BUCKET)
    before = F.coalesce(F.sum("net").over(along.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranges = ranges.withColumn("sum", F.col("opening") + before).withColumn(
        "start", F.col("sum") - F.least(F.lit(0), F.min("sum").over(along))).checkpoint()

    def refuses_nothing(start: str) -> Column:
        return F.col("plain") & F.coalesce(F.col(start) + F.col("lowest") >= 0, F.lit(True))

    known = ranges.where(refuses_nothing("start")).select(
        *keys, "net", (F.col("start") + F.col("lowest")).alias("below"), F.lit(None).cast("bigint").alias("above"), "start")
    replay = ranges.where(~refuses_nothing("start")).select(*keys, F.col("start").alias("balance"))
    while True:
        some = rows.join(replay, keys, "left_semi").select(*requests.columns, _BUCKET)
        found = _fold(some, replay, order, F.lit(True), spread, keys).groupBy(*keys).agg(
            F.sum(F.when(F.col("accepted"), change).otherwise(0)).alias("net"),
            F.min(F.when(F.col("accepted") & out, F.col("balance_after"))).alias("below"),
            F.min(F.when(~F.col("accepted") & out, quantity - F.col("available") - 1)).alias("above"))
        known = found.join(replay.withColumnRenamed("balance", "start"), keys).unionByName(
            known.join(replay, keys, "left_anti")).checkpoint()
        chained = (known.join(ranges.select(*keys, "opening"), keys).repartition("product_id").sortWithinPartitions(*keys)
                   .mapInPandas(chain_ranges, f"product_id long, {_BUCKET} long, balance long, wrong boolean").checkpoint())
        replay = chained.where("wrong").select(*keys, "balance")
        if replay.isEmpty():
            break
    settled = ranges.join(chained.select(*keys, "balance"), keys)
    quiet = settled.where(refuses_nothing("balance")).select(*keys, "balance")
    at_once = rows.join(quiet, keys).select(
        *requests.columns, F.lit(True).alias("accepted"), F.lit(None).cast("bigint").alias("available"),
        (F.col("balance") + F.col("_running")).alias("balance_after"))
    rest = settled.where(~refuses_nothing("balance")).select(*keys, "balance")
    some = rows.join(rest, keys, "left_semi").select(*requests.columns, _BUCKET)
    return _fold(some, rest, order, F.lit(True), spread, keys).drop(_BUCKET).unionByName(at_once)


def replay_ledger(inventory: DataFrame) -> DataFrame:
    """Replay every stored movement from zero stock in id order, with the decision of each."""
    return guard_withdrawals(inventory.select("id", "product_id", "type", "quantity"), None, order="id")


def refused_withdrawals(replayed: DataFrame) -> DataFrame:
    """The OUT movements a replay refused, with the balance each one saw."""
    return (replayed.where(~F.col("accepted") & (F.col("type") == F.lit("OUT")))
                    .select("id", "product_id", "quantity", "available"))


def closing_balances(replayed: DataFrame) -> DataFrame:
    """Each product's balance after the replay: the sum of its accepted signed quantities."""
    signed = (F.when(F.col("type") == F.lit("IN"), F.col("quantity"))
               .when(F.col("type") == F.lit("OUT"), -F.col("quantity")).otherwise(F.lit(0)))
    return (replayed.groupBy("product_id")
                    .agg(F.sum(F.when(F.col("accepted"), signed).otherwise(F.lit(0))).cast("bigint")
                          .alias("closing_balance")))


#: Recursive replay of each product's movements in id order from zero stock.
LEDGER_GUARD_AUDIT_SQL = """
WITH RECURSIVE r AS (
  SELECT id, product_id, type, quantity, row_number() OVER (PARTITION BY product_id ORDER BY id) AS n FROM inventory),
g(product_id, n, balance, id, refused, available) AS (
  SELECT DISTINCT product_id, CAST(0 AS BIGINT), CAST(0 AS BIGINT), CAST(NULL AS BIGINT), false, CAST(NULL AS BIGINT) FROM r
  UNION ALL
  SELECT g.product_id, g.n + 1,
         CASE WHEN r.type = 'IN' THEN g.balance + r.quantity
              WHEN r.type = 'OUT' AND r.quantity <= g.balance THEN g.balance - r.quantity
              ELSE g.balance END,
         r.id, r.type = 'OUT' AND r.quantity > g.balance, g.balance
  FROM g JOIN r ON r.product_id = g.product_id AND r.n = g.n + 1)
SELECT g.id, r.product_id, r.quantity, g.available
FROM g JOIN r ON r.id = g.id
WHERE g.refused
"""
