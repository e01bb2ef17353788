"""Structured Streaming jobs that keep ledger figures current as rows arrive.

Pattern shared by the aggregating jobs: a streaming aggregation in *update*
mode keeps one state row per key (product, day, month and label) in the
checkpoint; each micro-batch's changed keys are written by ``foreachBatch``
to ``<sink>/batch_id=<n>`` with overwrite, so a batch replayed after a
failure replaces its own output instead of adding to it.  The current result
is, per key, the row of the highest batch id; now and then these rows are
written together, so that a result need not read every batch there ever was.  No watermark is set on the
business date: backdated and late rows always count in their own period, and
state stays bounded by the number of keys.

Late rows never need special handling, because state is keyed by the period
the row names, not by arrival time.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillbook.functions.parsing import is_blank
from tillbook.operators import ingest
from tillbook.operators.expenses import share_pct
from tillbook.operators.stock import current_stock, signed_quantity, stock_status
from tillbook.operators.common import money
from tillbook.plans.intake import read_if_present
from tillbook.schema import SCHEMAS
from tillbook.streaming.replays import drop_seen


@dataclass(frozen=True)
class StreamPaths:
    """Where a streaming job keeps its checkpoint and its output."""

    checkpoint: str
    sink: str


def read_stream(spark: SparkSession, location: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``table`` in ``location``: a folder in which they arrive, or a pattern.

    ``files_per_batch`` caps a micro-batch.
    """
    reader = spark.readStream.schema(SCHEMAS[table]).format("parquet")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(location)


def _nothing_yet(stream: DataFrame, writer: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """Write an empty batch first, so results can be read even if no row ever arrives."""
    writer(stream.sparkSession.createDataFrame([], stream.schema), -1)
    return writer


def _mode(batch_id: int) -> str:
    """A batch that runs again replaces its output; the empty one from the first start stays as it is."""
    return "overwrite" if batch_id >= 0 else "ignore"


#: After so many micro-batches, the latest row of every key is written together, so that readers need few of them.
MERGE_EVERY = 100


def _batch_writer(spark: SparkSession, sink: str, keys: list[str] | None):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode(_mode(batch_id)).parquet(f"{sink}/batch_id={batch_id}")
        if keys and batch_id % MERGE_EVERY == MERGE_EVERY - 1 and batch_id > 0:
            latest_rows(spark, sink, keys, batch_id).write.mode("overwrite").parquet(f"{sink}-merged/batch_id={batch_id}")
    return write


def _start(writer: DataStreamWriter, paths: StreamPaths, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", paths.checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def start_update_stream(aggregated: DataFrame, paths: StreamPaths, keys: list[str] | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Run a stream in update mode into the idempotent per-batch sink, to be read by ``latest_rows`` with ``keys``."""
    writer = _nothing_yet(aggregated, _batch_writer(aggregated.sparkSession, paths.sink, keys))
    return _start(aggregated.writeStream.outputMode("update").foreachBatch(writer), paths, available_now)


def latest_rows(spark: SparkSession, sink: str, keys: list[str], before: int | None = None) -> DataFrame:
    """Per key, the values written by the most recent micro-batch.

    Reads the last merged rows, of a batch earlier than ``before`` if given, and the batches since then.
    """
    written, merged = spark.read.parquet(sink), read_if_present(spark, f"{sink}-merged")
    if merged is not None:
        if before is not None:
            merged = merged.where(F.col("batch_id") < before)
        last = merged.agg(F.max("batch_id")).first()[0]
        if last is not None:
            written = written.where(F.col("batch_id") > last).unionByName(merged.where(F.col("batch_id") == last))
    values = [c for c in written.columns if c not in keys and c != "batch_id"]
    last = written.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("v"))
    return last.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


# --- live stock ------------------------------------------------------------

def stock_stream(movements: DataFrame) -> DataFrame:
    """Running IN minus OUT per product over a movement stream (state: one row per product)."""
    return movements.groupBy("product_id").agg(F.sum(signed_quantity()).cast("bigint").alias("current_stock"))


def live_stock_result(spark: SparkSession, paths: StreamPaths, products: DataFrame) -> DataFrame:
    """Every product with its streamed stock (0 if it never moved) and status."""
    stock = latest_rows(spark, paths.sink, ["product_id"]).withColumnRenamed("product_id", "id")
    joined = products.select("id", "name", "low_stock_threshold").join(stock, "id", "left")
    current = F.coalesce("current_stock", F.lit(0)).cast("bigint")
    return joined.select("id", "name", "low_stock_threshold", current.alias("current_stock"),
                         stock_status(current, F.col("low_stock_threshold")).alias("status"))


# --- live profit -----------------------------------------------------------

def daily_profit_stream(takings: DataFrame, expenses: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, cost of goods and expenses per business day over two streams (stream-static cost join)."""
    costs = products.select(F.col("id").alias("product_id"), "cost_price")
    sales = (takings.join(costs, "product_id", "left")
                    .select(F.col("date").alias("day"), F.col("total_price").alias("revenue"),
                            (F.col("quantity") * F.col("cost_price")).cast("decimal(31,2)").alias("cogs"),
                            F.lit(None).cast("decimal(10,2)").alias("expenses")))
    spend = expenses.select(F.col("date").alias("day"), F.lit(None).cast("decimal(10,2)").alias("revenue"),
                            F.lit(None).cast("decimal(31,2)").alias("cogs"), F.col("amount").alias("expenses"))
    return (sales.unionByName(spend).groupBy("day")
                 .agg(F.sum("revenue").alias("revenue"), F.sum("cogs").alias("cogs"),
                      F.sum("expenses").alias("expenses")))


def live_profit_result(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    days = latest_rows(spark, paths.sink, ["day"])
    return days.select("day", money("revenue").alias("revenue"), money("cogs").alias("cogs"),
                       money("expenses").alias("expenses"),
                       (money("revenue") - money("cogs") - money("expenses")).cast("decimal(38,2)").alias("net_profit"))


# --- live best seller and expense breakdown --------------------------------

def units_by_day_and_name_stream(takings: DataFrame, products: DataFrame) -> DataFrame:
    names = products.select(F.col("id").alias("product_id"), "name")
    return (takings.where(F.col("product_id").isNotNull()).join(names, "product_id", "inner")
                   .groupBy(F.col("date").alias("day"), "name").agg(F.sum("quantity").cast("bigint").alias("units")))


def live_best_seller_result(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    units = latest_rows(spark, paths.sink, ["day", "name"])
    best = F.min(F.struct((-F.col("units")).alias("neg_units"), F.col("name").alias("name"))).alias("best")
    return (units.groupBy("day").agg(best)
                 .select("day", F.col("best.name").alias("name"), (-F.col("best.neg_units")).alias("units")))


def expense_by_month_and_label_stream(expenses: DataFrame) -> DataFrame:
    return (expenses.groupBy(F.trunc("date", "month").alias("month_start"), F.col("description").alias("label"))
                    .agg(F.sum("amount").alias("amount")))


def live_breakdown_result(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    labels = latest_rows(spark, paths.sink, ["month_start", "label"])
    totals = labels.groupBy("month_start").agg(F.sum("amount").alias("total"))
    return (labels.join(totals, "month_start")
                  .select("month_start", "label", money("amount").alias("amount"),
                          share_pct("amount", "total").alias("share_pct")))


# --- live intakes ----------------------------------------------------------

def intake_writer(sink: str, accepted_columns: list[str], decision_columns: list[str]):
    """Per micro-batch: the decision log, accepted rows (the table append) and the quarantine."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            batch.select(*decision_columns).write.mode(_mode(batch_id)).parquet(f"{sink}/decisions/batch_id={batch_id}")
            (batch.where(F.col("status") == F.lit(ingest.ACCEPTED)).select(*accepted_columns)
                  .write.mode(_mode(batch_id)).parquet(f"{sink}/appended/batch_id={batch_id}"))
            (batch.where(F.col("status") == F.lit(ingest.REJECTED))
                  .write.mode(_mode(batch_id)).parquet(f"{sink}/quarantine/batch_id={batch_id}"))
        finally:
            batch.unpersist()
    return write


def start_intake_stream(decided: DataFrame, paths: StreamPaths, accepted_columns: list[str] | None = None,
                        decision_columns: list[str] | None = None, available_now: bool = True,
                        writer: Callable[[DataFrame, int], None] | None = None) -> StreamingQuery:
    """Run an intake into its decision log, appended rows and quarantine, or into ``writer`` if given."""
    writer = _nothing_yet(decided, writer or intake_writer(paths.sink, accepted_columns, decision_columns))
    return _start(decided.writeStream.outputMode("append").foreachBatch(writer), paths, available_now)


def _with_status(cleaned: DataFrame) -> DataFrame:
    return cleaned.withColumn("status", F.when(F.col("reason").isNull(), F.lit(ingest.ACCEPTED))
                              .otherwise(F.lit(ingest.REJECTED)))


def drop_replays(requests: DataFrame, replay_window: str | None = None) -> DataFrame:
    """Drop replayed copies (rows sharing ``seq``) across micro-batches.

    Without ``replay_window`` every seq seen is remembered, by one bit each, so
    late originals count however late they are.  With a window such as ``"2 days"``, state is kept
    only that long past the latest receipt time (copies share ``received_at``),
    bounding it; a request received longer than the window before the newest
    one seen is then treated as late and dropped, so the window must exceed
    any delivery delay.
    """
    if replay_window is None:
        return drop_seen(requests)
    return requests.withWatermark("received_at", replay_window).dropDuplicatesWithinWatermark(["seq"])


def sales_intake_stream(requests: DataFrame, products: DataFrame, today: dt.date, id_base: int,
                        replay_window: str | None = None) -> DataFrame:
    """Validated takings requests; replayed copies dropped across batches; new id = id_base + seq."""
    unique = drop_replays(requests, replay_window)
    return (_with_status(ingest.clean_sales(unique, products, today))
            .withColumn("new_id", F.when(F.col("reason").isNull(), F.lit(id_base) + F.col("seq"))))


def expense_intake_stream(requests: DataFrame, today: dt.date, id_base: int,
                          replay_window: str | None = None) -> DataFrame:
    """Validated expense requests; replayed copies dropped across batches; new id = id_base + seq."""
    unique = drop_replays(requests, replay_window)
    return (_with_status(ingest.clean_expenses(unique, today))
            .withColumn("new_id", F.when(F.col("reason").isNull(), F.lit(id_base) + F.col("seq"))))


def intake_result(spark: SparkSession, paths: StreamPaths, columns: list[str]) -> DataFrame:
    """One row per decided seq from the decision log."""
    return spark.read.parquet(f"{paths.sink}/decisions").dropDuplicates(["seq"]).select(*columns)


# --- live catalogue edits and deletions ---------------------------------------

def product_change_stream(changes: DataFrame, products: DataFrame, id_base: int) -> DataFrame:
    """Catalogue edits decided one by one against the catalogue before the stream; an added product's id is id_base + seq.

    A decision depends on nothing but its own request, so a copy that arrives later decides the same again, and no
    request number has to be remembered.
    """
    cleaned = ingest.clean_product_changes(changes)
    known = products.select(F.col("id").alias("product_id"))
    status = (F.when(F.col("reason").isNotNull(), F.lit("invalid")).when(is_blank("id_text"), F.lit("added"))
              .when(F.col("product_id").isNotNull(), F.lit("replaced")).otherwise(F.lit("not_found")))
    decided = cleaned.join(known, cleaned["target"] == known["product_id"], "left").withColumn("status", status)
    applied = F.col("status").isin("added", "replaced")
    values = ["name", "category", "cost_price", "selling_price", "low_stock_threshold"]
    return decided.select(
        "seq", "status", F.when(F.col("status") == "replaced", F.col("product_id")).alias("product_id"),
        *[F.when(applied, F.col(c)).alias(c) for c in values], "reason", "id_text",
        F.when(F.col("status") == "added", F.lit(id_base) + F.col("seq")).alias("new_id"))


def product_deletion_stream(deletions: DataFrame, products: DataFrame, named: DataFrame) -> DataFrame:
    """Per deletion request, whether the product was there and how many movements and takings go with it.

    ``named`` counts the rows that name a product (product_id, movements, takings).
    """
    found = products.select(F.col("id").alias("product_id"), F.lit(True).alias("found"))
    rows = deletions.select("product_id").join(found, "product_id", "left").join(named, "product_id", "left")
    there = F.col("found").isNotNull()
    removed = [F.when(there, F.coalesce(c, F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias(f"{c}_removed")
               for c in ("movements", "takings")]
    return rows.select("product_id", there.alias("found"), *removed)


# --- live guard --------------------------------------------------------------

GUARD_DECISIONS = ("seq long, status string, reason string, new_id long, product_id long, type string, quantity int, "
                   "note string, date date, available long, balance_after long")


def _guard_writer(spark: SparkSession, sink: str, inventory: DataFrame, id_base: int):
    """Decide a micro-batch like a batch intake, from the balances that the one before it left.

    Each batch writes one balance per product.  The first one starts from the stored ledger, and a batch that runs
    again starts from the same balances as before, so its decisions are the same.  The requests are written first and
    read back by ``spark``, where, unlike in a stream's own session, adaptive execution is on.
    """
    columns = [part.split()[0] for part in GUARD_DECISIONS.split(", ")]
    publish = intake_writer(sink, [F.col("new_id").alias("id"), "product_id", "type", "quantity", "note", "date"], columns)
    publish(spark.createDataFrame([], GUARD_DECISIONS), -1)

    def write(batch: DataFrame, batch_id: int) -> None:
        requests = f"{sink}/requests/batch_id={batch_id}"
        batch.write.mode("overwrite").parquet(requests)
        if batch_id:
            balances = spark.read.parquet(f"{sink}/balances/batch_id={batch_id - 1}")
        else:
            balances = current_stock(inventory).withColumnRenamed("current_stock", "balance")
        decided = ingest.decide_from_balances(spark.read.parquet(requests), balances)
        new_id = F.when(F.col("status") == F.lit(ingest.ACCEPTED), F.lit(id_base) + F.col("seq"))
        publish(decided.withColumn("new_id", new_id), batch_id)
        changes = spark.read.parquet(f"{sink}/appended/batch_id={batch_id}").select(
            "product_id", signed_quantity().cast("bigint").alias("balance"))
        after = balances.unionByName(changes).groupBy("product_id").agg(F.sum("balance").alias("balance"))
        after.write.mode("overwrite").parquet(f"{sink}/balances/batch_id={batch_id}")
    return write


def start_guard_stream(requests: DataFrame, products: DataFrame, inventory: DataFrame, paths: StreamPaths, today: dt.date,
                       id_base: int, replay_window: str | None = None, available_now: bool = True) -> StreamingQuery:
    """Decide cleaned movement requests by the no-overdraw rule, balances carried across micro-batches.

    Replayed copies are dropped across batches first (state keyed by seq), so every distinct request is decided exactly
    once, in arrival order: by micro-batch, then by seq within a batch.
    """
    cleaned = ingest.clean_movements(drop_replays(requests, replay_window), products, today)
    writer = _guard_writer(requests.sparkSession, paths.sink, inventory, id_base)
    return _start(cleaned.writeStream.outputMode("append").foreachBatch(writer), paths, available_now)
