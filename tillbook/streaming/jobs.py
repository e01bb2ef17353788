"""Runnable streaming jobs over a folder of ledger tables.

Each job streams its input table's files from ``source`` (by default the
table's file in ``folder``), runs until every available file is processed
(``availableNow``), and returns the current result read from its sink.
Intake jobs accept ``replay_window`` to bound their replay-dedupe state (see
``live.drop_replays``).  Pass
the same ``state_dir`` to resume a stopped job from its checkpoint: processed
files are not read again and no row is counted twice.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.maintain import catalogue_after
from tillbook.plans.intake import EXPENSE_COLUMNS, SALE_COLUMNS
from tillbook.schema import EXPENSES, TAKINGS
from tillbook.session import new_run_dir
from tillbook.sources.sinks import write_table
from tillbook.sources.tables import read_table
from tillbook.streaming import books, live

#: Default date that blank request dates take.
DEFAULT_TODAY = "2026-12-31"


def _paths(spark: SparkSession, job: str, state_dir: str | None) -> live.StreamPaths:
    base = state_dir or new_run_dir(spark, job)
    return live.StreamPaths(checkpoint=f"{base}/checkpoint", sink=f"{base}/sink")


def _stream(spark: SparkSession, folder: str, table: str, source: str | None, files_per_batch: int | None) -> DataFrame:
    if source:
        return live.read_stream(spark, source, table, files_per_batch)
    # As a pattern, the path may name one file as well as a folder of part files.
    return live.read_stream(spark, f"{folder.rstrip('/')}/{{{table}}}.parquet", table, files_per_batch)


def _max_id(spark: SparkSession, folder: str, table: str) -> int:
    row = read_table(spark, folder, table).agg(F.max("id").alias("m")).first()
    return int(row["m"] or 0)


def live_stock(spark: SparkSession, folder: str, state_dir: str | None = None, source: str | None = None,
               files_per_batch: int | None = None) -> DataFrame:
    """Every product's stock and status, kept current as movements stream in."""
    paths = _paths(spark, "live_stock", state_dir)
    movements = _stream(spark, folder, "inventory", source, files_per_batch)
    live.start_update_stream(live.stock_stream(movements), paths, ["product_id"]).awaitTermination()
    return live.live_stock_result(spark, paths, read_table(spark, folder, "products"))


def live_profit_by_day(spark: SparkSession, folder: str, state_dir: str | None = None,
                       takings_source: str | None = None, expenses_source: str | None = None,
                       files_per_batch: int | None = None) -> DataFrame:
    """Daily profit and loss, kept current as takings and expenses stream in."""
    paths = _paths(spark, "live_profit_by_day", state_dir)
    takings = _stream(spark, folder, "takings", takings_source, files_per_batch)
    expenses = _stream(spark, folder, "expenses", expenses_source, files_per_batch)
    products = read_table(spark, folder, "products")
    live.start_update_stream(live.daily_profit_stream(takings, expenses, products), paths, ["day"]).awaitTermination()
    return live.live_profit_result(spark, paths)


def live_best_seller_by_day(spark: SparkSession, folder: str, state_dir: str | None = None,
                            source: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Each day's best-selling product name, kept current as takings stream in."""
    paths = _paths(spark, "live_best_seller_by_day", state_dir)
    takings = _stream(spark, folder, "takings", source, files_per_batch)
    products = read_table(spark, folder, "products")
    live.start_update_stream(live.units_by_day_and_name_stream(takings, products), paths, ["day", "name"]).awaitTermination()
    return live.live_best_seller_result(spark, paths)


def live_expense_breakdown_by_month(spark: SparkSession, folder: str, state_dir: str | None = None,
                                    source: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """The monthly expense breakdown by description, kept current as expenses stream in."""
    paths = _paths(spark, "live_expense_breakdown_by_month", state_dir)
    expenses = _stream(spark, folder, "expenses", source, files_per_batch)
    live.start_update_stream(live.expense_by_month_and_label_stream(expenses), paths, ["month_start", "label"]).awaitTermination()
    return live.live_breakdown_result(spark, paths)


def live_ingest_sales(spark: SparkSession, folder: str, today: str = DEFAULT_TODAY, state_dir: str | None = None,
                      source: str | None = None, files_per_batch: int | None = None,
                      replay_window: str | None = None) -> DataFrame:
    """Validate streamed takings requests; append accepted ones, quarantine the rest."""
    paths = _paths(spark, "live_ingest_sales", state_dir)
    requests = _stream(spark, folder, "sale_requests", source, files_per_batch)
    products = read_table(spark, folder, "products")
    decided = live.sales_intake_stream(requests, products, dt.date.fromisoformat(today),
                                       _max_id(spark, folder, "takings"), replay_window)
    accepted = [F.col("new_id").alias("id"), "product_id", "quantity", "total_price", "payment_type", "sale_type", "date"]
    live.start_intake_stream(decided, paths, accepted, SALE_COLUMNS).awaitTermination()
    return live.intake_result(spark, paths, ["seq", "status", "product_id", "quantity", "total_price", "payment_type",
                                             "sale_type", "date"])


def live_ingest_expenses(spark: SparkSession, folder: str, today: str = DEFAULT_TODAY, state_dir: str | None = None,
                         source: str | None = None, files_per_batch: int | None = None,
                         replay_window: str | None = None) -> DataFrame:
    """Validate streamed expense requests; append accepted ones, quarantine the rest."""
    paths = _paths(spark, "live_ingest_expenses", state_dir)
    requests = _stream(spark, folder, "expense_requests", source, files_per_batch)
    decided = live.expense_intake_stream(requests, dt.date.fromisoformat(today), _max_id(spark, folder, "expenses"),
                                         replay_window)
    accepted = [F.col("new_id").alias("id"), "description", "amount", "date"]
    live.start_intake_stream(decided, paths, accepted, EXPENSE_COLUMNS).awaitTermination()
    return live.intake_result(spark, paths, ["seq", "status", "description", "amount", "date"])


def live_books(spark: SparkSession, folder: str, today: str = DEFAULT_TODAY, state_dir: str | None = None,
               sales_source: str | None = None, expenses_source: str | None = None,
               files_per_batch: int | None = None) -> DataFrame:
    """Profit and loss of every month and year, kept current as raw takings and expense requests stream into the books."""
    base, day = state_dir or new_run_dir(spark, "live_books"), dt.date.fromisoformat(today)
    products, takings, expenses = (read_table(spark, folder, t) for t in ("products", "takings", "expenses"))
    sales_paths, expense_paths = (_paths(spark, "live_books", f"{base}/{t}") for t in ("takings", "expenses"))
    sales = live.sales_intake_stream(_stream(spark, folder, "sale_requests", sales_source, files_per_batch), products, day,
                                     _max_id(spark, folder, "takings"))
    spent = live.expense_intake_stream(_stream(spark, folder, "expense_requests", expenses_source, files_per_batch), day,
                                       _max_id(spark, folder, "expenses"))
    new_id = F.col("new_id").alias("id")
    running = [
        books.start_books_stream(sales, sales_paths, [new_id, *TAKINGS.fieldNames()[1:]], SALE_COLUMNS, takings,
                                 lambda rows: books.monthly_takings(rows, products)),
        books.start_books_stream(spent, expense_paths, [new_id, *EXPENSES.fieldNames()[1:]], EXPENSE_COLUMNS, expenses,
                                 books.monthly_expenses)]
    for query in running:
        query.awaitTermination()
    return books.books_result(spark, sales_paths, expense_paths)


def live_guard(spark: SparkSession, folder: str, today: str = DEFAULT_TODAY, state_dir: str | None = None,
               source: str | None = None, files_per_batch: int | None = None,
               replay_window: str | None = None) -> DataFrame:
    """Decide streamed movement requests under the no-overdraw rule, balances carried across batches."""
    paths = _paths(spark, "live_guard", state_dir)
    requests = _stream(spark, folder, "movement_requests", source, files_per_batch)
    products, inventory = read_table(spark, folder, "products"), read_table(spark, folder, "inventory")
    live.start_guard_stream(requests, products, inventory, paths, dt.date.fromisoformat(today),
                            _max_id(spark, folder, "inventory"), replay_window).awaitTermination()
    return live.intake_result(spark, paths, ["seq", "status", "product_id", "available", "balance_after"])


def ingest_product_changes_live(spark: SparkSession, folder: str, state_dir: str | None = None, source: str | None = None,
                                files_per_batch: int | None = None) -> DataFrame:
    """Apply catalogue edits as they stream in; unknown ids and invalid edits are reported, the latter with reasons.

    Once all that has arrived is decided, the catalogue that results is written to a new folder of ``catalogue`` in the
    state folder, and the invalid edits to one of ``quarantine``.
    """
    base = state_dir or new_run_dir(spark, "ingest_product_changes_live")
    paths = _paths(spark, "ingest_product_changes_live", base)
    products = read_table(spark, folder, "products")
    changes = _stream(spark, folder, "product_changes", source, files_per_batch)
    decided = live.product_change_stream(changes, products, _max_id(spark, folder, "products"))
    live.start_update_stream(decided, paths).awaitTermination()
    decisions, run = spark.read.parquet(paths.sink).dropDuplicates(["seq"]), uuid.uuid4().hex
    write_table(catalogue_after(products, decisions), f"{base}/catalogue/{run}")
    write_table(decisions.where("status = 'invalid'"), f"{base}/quarantine/{run}")
    return decisions.select("seq", "status", "product_id", "name", "category", "cost_price", "selling_price",
                            "low_stock_threshold")


def ingest_product_deletions_live(spark: SparkSession, folder: str, state_dir: str | None = None,
                                  source: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Delete products as requests stream in, together with their movements and takings.

    A deletion is in force once its batch is written: ``sink`` then names the product, and whoever reads the tables
    leaves out what it names.  The three tables are rewritten once, when all that has arrived is applied, to a new folder
    of ``tables`` in the state folder.  Rows per product are counted once, not in each batch.
    """
    base = state_dir or new_run_dir(spark, "ingest_product_deletions_live")
    paths = _paths(spark, "ingest_product_deletions_live", base)
    run = f"{base}/tables/{uuid.uuid4().hex}"
    tables = {name: read_table(spark, folder, name) for name in ("products", "inventory", "takings")}
    rows = tables["inventory"].select("product_id", F.lit(1).alias("movements"), F.lit(0).alias("takings")).union(
        tables["takings"].where("product_id IS NOT NULL").select("product_id", F.lit(0), F.lit(1)))
    counted = write_table(rows.groupBy("product_id").agg(F.sum("movements").alias("movements"), F.sum("takings").alias("takings")),
                          f"{run}/named")
    deletions = _stream(spark, folder, "product_deletions", source, files_per_batch)
    decided = live.product_deletion_stream(deletions, tables["products"], spark.read.parquet(counted))
    live.start_update_stream(decided, paths).awaitTermination()
    report = spark.read.parquet(paths.sink).drop("batch_id").dropDuplicates(["product_id"])
    gone = report.where("found").select("product_id")
    for name, table in tables.items():
        key = "id" if name == "products" else "product_id"
        write_table(table.join(gone.withColumnRenamed("product_id", key), key, "left_anti").select(table.columns), f"{run}/{name}")
    return report
