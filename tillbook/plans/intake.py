"""Intake jobs: validated, guarded and restartable appends to the ledger.

Each job keeps its state in a folder (``state_dir``; a fresh one below
``spark.checkpoint.dir`` unless given):

* ``decisions/``  -- the write-ahead log: one row per decided ``seq``;
* ``appended/``   -- accepted rows in the target table's schema, with new ids;
* ``quarantine/`` -- rejected requests with their reasons;
* ``staged/``     -- each run's decisions before numbering, written once and read back;
* ``completed/``  -- a mark for each run whose rows are all published;
* ``highest_ids/`` -- the highest id of each file of the table, so that a later run reads the ids of new files only.

The first three hold a folder ``run=<n>`` for each run.  Only the last run can
have stopped before all its decisions were published, so a new run first
publishes what is missing of that one.  Then it decides only the seqs the log
does not hold, and logs their decisions before publishing them.
Re-running with the same ``state_dir`` therefore never applies a seq twice.
The current table is the stored one plus ``appended/``; new ids start above
the largest id of both.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators import ingest
from tillbook.schema import EXPENSES, INVENTORY, TAKINGS
from tillbook.session import new_run_dir
from tillbook.sources.high_marks import highest_ids
from tillbook.sources.tables import read_table, table_path


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet data at ``path``, or None when nothing was written there yet, or a first write was cut short."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def _as_table(decisions: DataFrame, schema) -> DataFrame:
    rows = decisions.where(F.col("status") == F.lit(ingest.ACCEPTED)).withColumn("id", F.col("new_id"))
    return rows.select([F.col(f.name).cast(f.dataType) for f in schema.fields])


def publish_rows(spark: SparkSession, state_dir: str, run: int, outputs: dict[str, tuple[DataFrame, list[str]]]) -> None:
    """Append the rows of a run that are missing in each output, then mark the run as complete.

    ``outputs`` gives each folder's rows and the columns that tell them apart.  Readers see nothing of a run before its mark.
    """
    for name, (rows, key) in outputs.items():
        target = f"{state_dir}/{name}/run={run}"
        done = read_if_present(spark, target)
        if done is not None:
            rows = rows.join(done.select(key), key, "left_anti").select(rows.columns)
        rows.write.mode("append").parquet(target)
    if run > completed_run(spark, state_dir):
        spark.createDataFrame([(run,)], "completed int").coalesce(1).write.mode("append").parquet(f"{state_dir}/completed")


def completed_run(spark: SparkSession, state_dir: str) -> int:
    """The last run whose rows are all published; runs are published one after the other."""
    marks = read_if_present(spark, f"{state_dir}/completed")
    return 0 if marks is None else marks.agg(F.coalesce(F.max("completed"), F.lit(0))).first()[0]


def publish(spark: SparkSession, state_dir: str, schema, run: int) -> None:
    """Append a run's logged decisions not yet published to ``appended/`` and ``quarantine/`` (idempotent)."""
    decisions = spark.read.parquet(f"{state_dir}/decisions/run={run}")
    publish_rows(spark, state_dir, run, {"appended": (_as_table(decisions, schema), ["id"]),
                                         "quarantine": (decisions.where(F.col("status") == F.lit(ingest.REJECTED)), ["seq"])})


def appended_rows(spark: SparkSession, state_dir: str, name: str = "appended") -> DataFrame | None:
    """All rows that completed runs with this state folder have added to a table, or None before the first run.

    A run that is being published, or was cut short, isn't seen in part.
    """
    rows = read_if_present(spark, f"{state_dir}/{name}")
    return None if rows is None else rows.where(F.col("run") <= completed_run(spark, state_dir)).drop("run")


def run_intake(spark: SparkSession, folder: str, intake_name: str, table_name: str, schema, state_dir: str,
               decide: Callable[[DataFrame, DataFrame], DataFrame], columns: list[str]) -> DataFrame:
    """Decide the intake's undecided seqs against the stored table (+ earlier appends) and log and publish them.

    ``decide(requests, current_table)`` returns decisions with ``seq``,
    ``status``, ``reason`` and the parsed columns.  Returns the whole decision
    log, read back from storage.
    """
    requests, run = ingest.distinct_requests(read_table(spark, folder, intake_name)), 1
    logged = read_if_present(spark, f"{state_dir}/decisions")
    if logged is not None:
        requests = requests.join(logged.select("seq"), "seq", "left_anti")
        last = logged.agg(F.max("run")).first()[0]
        if last is not None:
            publish(spark, state_dir, schema, last)
            run = last + 1
    appended, table = appended_rows(spark, state_dir), read_table(spark, folder, table_name)
    current = table if appended is None else table.unionByName(appended)
    # Decisions feed a numbering pass, a join and the log write: compute them once into a
    # staged table of this run in the state folder, then number the staged rows.
    staged = f"{state_dir}/staged/{uuid.uuid4().hex}"
    decide(requests, current).write.parquet(staged)
    used = highest_ids(spark, [table_path(folder, table_name), f"{state_dir}/appended"], f"{state_dir}/highest_ids")
    decided = ingest.with_new_ids(spark.read.parquet(staged), used)
    decided.select(*columns).write.mode("append").parquet(f"{state_dir}/decisions/run={run}")
    publish(spark, state_dir, schema, run)
    return spark.read.parquet(f"{state_dir}/decisions").select(*columns)


MOVEMENT_COLUMNS = ["seq", "status", "reason", "new_id", "product_id", "type", "quantity", "note", "date", "available"]
SALE_COLUMNS = ["seq", "status", "reason", "new_id", "product_id", "quantity", "total_price", "payment_type",
                "sale_type", "date"]
EXPENSE_COLUMNS = ["seq", "status", "reason", "new_id", "description", "amount", "date"]


def ingest_movements(spark: SparkSession, folder: str, today: dt.date, state_dir: str | None = None) -> DataFrame:
    """Clean, validate and guard the movement intake in ``seq`` order; append accepted movements."""
    state_dir = state_dir or new_run_dir(spark, "ingest_movements")
    products = read_table(spark, folder, "products")

    def decide(requests: DataFrame, inventory: DataFrame) -> DataFrame:
        return ingest.decide_movements(ingest.clean_movements(requests, products, today), inventory)

    return run_intake(spark, folder, "movement_requests", "inventory", INVENTORY, state_dir, decide, MOVEMENT_COLUMNS)


def ingest_sales(spark: SparkSession, folder: str, today: dt.date, state_dir: str | None = None) -> DataFrame:
    """Validate the takings intake, fill defaults and append accepted takings (stock is not touched)."""
    state_dir = state_dir or new_run_dir(spark, "ingest_sales")
    products = read_table(spark, folder, "products")

    def decide(requests: DataFrame, _takings: DataFrame) -> DataFrame:
        cleaned = ingest.clean_sales(requests, products, today)
        return cleaned.withColumn("status", F.when(F.col("reason").isNull(), F.lit(ingest.ACCEPTED))
                                  .otherwise(F.lit(ingest.REJECTED)))

    return run_intake(spark, folder, "sale_requests", "takings", TAKINGS, state_dir, decide, SALE_COLUMNS)


def ingest_expenses(spark: SparkSession, folder: str, today: dt.date, state_dir: str | None = None) -> DataFrame:
    """Derive descriptions, validate amounts and dates and append accepted expenses."""
    state_dir = state_dir or new_run_dir(spark, "ingest_expenses")

    def decide(requests: DataFrame, _expenses: DataFrame) -> DataFrame:
        cleaned = ingest.clean_expenses(requests, today)
        return cleaned.withColumn("status", F.when(F.col("reason").isNull(), F.lit(ingest.ACCEPTED))
                                  .otherwise(F.lit(ingest.REJECTED)))

    return run_intake(spark, folder, "expense_requests", "expenses", EXPENSES, state_dir, decide, EXPENSE_COLUMNS)
