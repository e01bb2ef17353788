"""Bulk loading of requests: what is sound goes into the tables at once, without the stock guard."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.audits import validate_rows
from tillbook.operators.ingest import _trim_sql, check_references, distinct_requests
from tillbook.operators.validate import VALIDATE_REQUESTS_SQL, typed_requests, with_problems
from tillbook.sources.load import bulk_load, column_defaults, with_defaults
from tillbook.sources.sinks import write_table
from tillbook.sources.tables import read_table

#: The stored table that each intake adds to.
TARGETS = {"movement_requests": "inventory", "sale_requests": "takings", "expense_requests": "expenses"}


def _table_rows(typed: DataFrame, table: str, today: dt.date) -> DataFrame:
    """Typed requests with the columns of their table, and defaults for what they leave blank."""
    if table == "takings":
        typed = typed.withColumnRenamed("amount", "total_price")
    if table == "expenses":
        typed = typed.withColumn("description", F.coalesce("description", "category"))
    defaults = {c: F.coalesce(c, value) for c, value in column_defaults(table, today).items()}
    return typed.withColumns(defaults).drop("received_at", "category")


def load_requests(spark: SparkSession, folder: str, today: dt.date, out: str) -> DataFrame:
    """Load the sound requests of three intakes into tables below ``out``, and count what came of all of them.

    Returns ``table_name, outcome, requests`` with the outcomes ``loaded``, ``faulty`` (a field doesn't hold what it
    should), ``unknown_product`` and ``broken_rule`` (the complete row breaks a rule of its table).  The rows of each
    outcome lie in a folder of that name.  New ids follow the largest stored one in the order of the requests.
    """
    products, counts = read_table(spark, folder, "products"), []
    for intake, table in TARGETS.items():
        checked = spark.read.parquet(write_table(
            with_problems(distinct_requests(read_table(spark, folder, intake)), intake), f"{out}/checked/{table}"))
        sound = F.size("problems") == 0
        rows = _table_rows(typed_requests(checked.where(sound), intake), table, today)
        write_table(checked.where(~sound), f"{out}/faulty/{table}")
        outcomes = ["loaded", "faulty", "broken_rule"]
        if table != "expenses":
            rows, orphans = check_references(rows, products, nullable=table == "takings")
            write_table(orphans, f"{out}/unknown_product/{table}")
            outcomes.append("unknown_product")
        complete = with_defaults(rows, table, today, read_table(spark, folder, table), "seq")
        ok, broken = validate_rows(spark.read.parquet(write_table(complete, f"{out}/complete/{table}")), table)
        bulk_load(ok, table, f"{out}/loaded/{table}", today)
        write_table(broken, f"{out}/broken_rule/{table}")
        counts += [spark.read.parquet(f"{out}/{outcome}/{table}").agg(F.count(F.lit(1)).alias("requests")).select(
            F.lit(table).alias("table_name"), F.lit(outcome).alias("outcome"), "requests") for outcome in outcomes]
    return reduce(DataFrame.unionByName, counts).where("requests > 0")


LOAD_REQUESTS_SQL = f"""
WITH faulty AS (SELECT DISTINCT table_name AS intake, seq FROM ({VALIDATE_REQUESTS_SQL}) v),
r AS (
  SELECT DISTINCT 'movement_requests' AS intake, 'inventory' AS table_name, seq, {_trim_sql('product_id')} AS product FROM movement_requests
  UNION ALL SELECT DISTINCT 'sale_requests', 'takings', seq, {_trim_sql('product_id')} FROM sale_requests
  UNION ALL SELECT DISTINCT 'expense_requests', 'expenses', seq, NULL FROM expense_requests)
SELECT table_name, CASE WHEN faulty.seq IS NOT NULL THEN 'faulty'
                        WHEN TRY_CAST(product AS BIGINT) NOT IN (SELECT id FROM products) THEN 'unknown_product'
                        ELSE 'loaded' END AS outcome, count(*) AS requests
FROM r LEFT JOIN faulty USING (intake, seq)
GROUP BY 1, 2
"""
