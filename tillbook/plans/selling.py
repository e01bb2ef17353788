"""Selling from stock: both intakes in one order of receipt, so that nothing is sold that isn't there.

A sale that names a product takes its units out of stock at once, like an OUT
movement, and is refused if they aren't there.  Decisions are logged before any
row is published, like those of the other intakes (see ``tillbook.plans.intake``),
so a run after a stop applies no request twice.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators import ingest
from tillbook.operators.sequence import with_row_numbers
from tillbook.operators.stock import current_stock
from tillbook.plans import intake
from tillbook.schema import INVENTORY, TAKINGS
from tillbook.session import new_run_dir
from tillbook.sources.sinks import write_table
from tillbook.sources.tables import read_table

MOVEMENTS, SALES = "movement_requests", "sale_requests"


def in_order_of_receipt(movements: DataFrame, sales: DataFrame) -> DataFrame:
    """Cleaned requests of both intakes with their ``place``: by time of receipt, ties movements first, then by seq."""
    sold = sales.withColumns({"type": F.when(F.col("product_id").isNotNull(), F.lit("OUT")), "table_name": F.lit(SALES),
                              "_late": F.lit(1)})
    both = movements.withColumns({"table_name": F.lit(MOVEMENTS), "_late": F.lit(0)}).unionByName(sold, allowMissingColumns=True)
    timed = both.withColumn("_received", F.unix_micros("received_at"))
    return with_row_numbers(timed, ["_received", "_late", "seq"], "place").drop("_received", "_late", "received_at")


def _published(spark: SparkSession, state_dir: str, run: int) -> None:
    """Append the rows of a run's decisions that aren't in the tables yet."""
    decided = spark.read.parquet(f"{state_dir}/decisions/run={run}")
    takings = decided.where("taking_id IS NOT NULL").withColumn("id", F.col("taking_id"))
    moved = decided.where("movement_id IS NOT NULL").withColumn("id", F.col("movement_id"))
    intake.publish_rows(spark, state_dir, run, {
        "takings": (takings.select([F.col(f.name).cast(f.dataType) for f in TAKINGS.fields]), ["id"]),
        "inventory": (moved.select([F.col(f.name).cast(f.dataType) for f in INVENTORY.fields]), ["id"]),
        "quarantine": (decided.where(F.col("status") == F.lit(ingest.REJECTED)), ["table_name", "seq"])})


def sell_from_stock(spark: SparkSession, folder: str, today: dt.date, state_dir: str | None = None) -> DataFrame:
    """Record movement and takings requests in one order, each sale taking its units out of stock at once.

    Accepted sales go to ``takings`` below ``state_dir``; accepted movements, and an OUT for each accepted sale of a
    product, to ``inventory``; rejected requests to ``quarantine``.  Returns table_name, seq, status, available (the stock
    that a refused request saw) and stock_after (an accepted one) for every request.
    """
    state = state_dir or new_run_dir(spark, "sell_from_stock")
    products, inventory, takings = (read_table(spark, folder, t) for t in ("products", "inventory", "takings"))
    requests = {t: ingest.distinct_requests(read_table(spark, folder, t)) for t in (MOVEMENTS, SALES)}
    logged, run = intake.read_if_present(spark, f"{state}/decisions"), 1
    if logged is not None:
        requests = {t: rows.join(logged.where(F.col("table_name") == t).select("seq"), "seq", "left_anti")
                    for t, rows in requests.items()}
        last = logged.agg(F.max("run")).first()[0]
        if last is not None:
            _published(spark, state, last)
            run = last + 1
    moved, sold = (intake.appended_rows(spark, state, t) for t in ("inventory", "takings"))
    inventory = inventory if moved is None else inventory.unionByName(moved)
    takings = takings if sold is None else takings.unionByName(sold)
    cleaned = in_order_of_receipt(ingest.clean_movements(requests[MOVEMENTS], products, today),
                                  ingest.clean_sales(requests[SALES], products, today))
    # Decided once into a staged table, since numbering and the log both read them.
    decided = spark.read.parquet(write_table(
        ingest.decide_from_balances(cleaned, current_stock(inventory).withColumnRenamed("current_stock", "balance"), "place"),
        f"{state}/staged/{uuid.uuid4().hex}"))
    accepted = decided.where(F.col("status") == F.lit(ingest.ACCEPTED))
    sales = accepted.where(F.col("table_name") == SALES).select("place")
    moves = accepted.where("product_id IS NOT NULL").select("place")
    numbered = (decided.join(ingest.assign_ids(sales, takings.select("id"), "place", "taking_id"), "place", "left")
                .join(ingest.assign_ids(moves, inventory.select("id"), "place", "movement_id"), "place", "left"))
    note = F.coalesce("note", F.lit(""))
    write_table(numbered.withColumn("note", note).withColumnRenamed("balance_after", "stock_after"), f"{state}/decisions/run={run}", "append")
    _published(spark, state, run)
    return spark.read.parquet(f"{state}/decisions").select("table_name", "seq", "status", "available", "stock_after")


#: Both intakes in one order, replayed product by product.  ``$today`` is the date that blank request dates take.
SELL_FROM_STOCK_SQL = f"""
WITH RECURSIVE s AS ({ingest.INGEST_SALES_SQL}), m AS (SELECT * FROM ({ingest.INGEST_MOVEMENTS_SQL}) d),
v AS (
  SELECT 'movement_requests' AS table_name, seq, received_at, 0 AS late, product_id, type, quantity,
         status = 'accepted' OR reason = 'insufficient stock' AS valid
  FROM m JOIN (SELECT DISTINCT seq, received_at FROM movement_requests) r USING (seq)
  UNION ALL
  SELECT 'sale_requests', seq, received_at, 1, product_id, 'OUT', quantity, status = 'accepted'
  FROM s JOIN (SELECT DISTINCT seq, received_at FROM sale_requests) r USING (seq)),
o AS (SELECT *, CASE WHEN valid AND product_id IS NOT NULL THEN
               row_number() OVER (PARTITION BY valid, product_id ORDER BY received_at, late, seq) END AS n FROM v),
stock AS (SELECT product_id, sum(CASE WHEN type = 'IN' THEN quantity WHEN type = 'OUT' THEN -quantity ELSE 0 END) AS balance
          FROM inventory GROUP BY 1),
g(product_id, n, balance, refused) AS (
  SELECT DISTINCT o.product_id, CAST(0 AS BIGINT), CAST(coalesce(balance, 0) AS BIGINT), false
  FROM o LEFT JOIN stock USING (product_id) WHERE n IS NOT NULL
  UNION ALL
  SELECT g.product_id, g.n + 1,
         CASE WHEN o.type = 'IN' THEN g.balance + o.quantity WHEN o.quantity <= g.balance THEN g.balance - o.quantity ELSE g.balance END,
         o.type = 'OUT' AND o.quantity > g.balance
  FROM g JOIN o ON o.product_id = g.product_id AND o.n = g.n + 1)
SELECT table_name, seq, CASE WHEN valid AND NOT coalesce(refused, false) THEN 'accepted' ELSE 'rejected' END AS status,
       CASE WHEN refused THEN balance END AS available, CASE WHEN NOT refused THEN balance END AS stock_after
FROM o LEFT JOIN g ON g.product_id = o.product_id AND g.n = o.n
"""
