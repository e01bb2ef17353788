"""Profit and loss of every month and year, kept current while raw requests stream into the books.

Each intake is one stream.  After a micro-batch, a stream writes the totals of
every month that result from it: those after the batch before, plus what the
batch added.  That is a few rows, so a reader takes the last totals of both
streams, however many batches there were, and a batch that runs again writes the
same totals again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.operators import ingest
from tillbook.operators.common import money
from tillbook.streaming import live

AMOUNTS = ("revenue", "cogs", "expenses")


def monthly_takings(takings: DataFrame, products: DataFrame) -> DataFrame:
    """month_start, revenue and cost of goods (of known products, at their current cost)."""
    units = takings.groupBy(F.trunc("date", "month").alias("month_start"), "product_id").agg(
        F.sum("total_price").alias("revenue"), F.sum("quantity").alias("units"))
    costs = products.select(F.col("id").alias("product_id"), "cost_price")
    cost = (F.col("units") * F.col("cost_price")).cast("decimal(38,2)")
    return units.join(costs, "product_id", "left").groupBy("month_start").agg(
        money(F.sum("revenue")).alias("revenue"), money(F.sum(cost)).alias("cogs")).withColumn("expenses", money(F.lit(0)))


def monthly_expenses(expenses: DataFrame) -> DataFrame:
    nothing = money(F.lit(0))
    return expenses.groupBy(F.trunc("date", "month").alias("month_start")).agg(
        nothing.alias("revenue"), nothing.alias("cogs"), money(F.sum("amount")).alias("expenses"))


def _summed(totals: DataFrame, *keys: str) -> DataFrame:
    return totals.groupBy(*keys).agg(*(money(F.sum(c)).alias(c) for c in AMOUNTS))


def start_books_stream(decided: DataFrame, paths: live.StreamPaths, accepted: list[Column | str], decisions: list[str],
                       stored: DataFrame, monthly: Callable[[DataFrame], DataFrame], available_now: bool = True) -> StreamingQuery:
    """Run an intake whose totals start from the ``stored`` rows; ``monthly`` turns rows of the table into months."""
    spark = decided.sparkSession
    publish = live.intake_writer(paths.sink, accepted, decisions)

    def write(batch: DataFrame, batch_id: int) -> None:
        publish(batch, batch_id)
        target = f"{paths.sink}/totals/batch_id={batch_id}"
        if batch_id < 0:
            monthly(stored).write.mode("ignore").parquet(target)
            return
        added = monthly(spark.read.parquet(f"{paths.sink}/appended/batch_id={batch_id}"))
        before = spark.read.parquet(f"{paths.sink}/totals/batch_id={batch_id - 1}")
        _summed(before.unionByName(added), "month_start").coalesce(1).write.mode("overwrite").parquet(target)

    return live.start_intake_stream(decided, paths, writer=write, available_now=available_now)


def books_result(spark: SparkSession, *streams: live.StreamPaths) -> DataFrame:
    """Profit and loss by month and by year, from the last totals of each stream."""
    months = None
    for paths in streams:
        totals = spark.read.parquet(f"{paths.sink}/totals")
        last = totals.where(F.col("batch_id") == totals.agg(F.max("batch_id")).first()[0]).drop("batch_id")
        months = last if months is None else months.unionByName(last)
    periods = months.select(F.inline(F.array(
        F.struct(F.lit("monthly").alias("grain"), F.col("month_start").alias("period_start"), *AMOUNTS),
        F.struct(F.lit("yearly").alias("grain"), F.trunc("month_start", "year").alias("period_start"), *AMOUNTS))))
    net = (F.col("revenue") - F.col("cogs") - F.col("expenses")).cast("decimal(38,2)")
    return _summed(periods, "grain", "period_start").withColumn("net_profit", net)


#: ``$today`` is the date that blank request dates take.
LIVE_BOOKS_SQL = f"""
WITH s AS ({ingest.INGEST_SALES_SQL}), x AS ({ingest.INGEST_EXPENSES_SQL}),
t AS (SELECT date, product_id, quantity, total_price FROM takings
      UNION ALL SELECT date, product_id, quantity, total_price FROM s WHERE status = 'accepted'),
m AS (SELECT date, total_price AS r, quantity * cost_price AS c, 0 AS e FROM t LEFT JOIN products ON products.id = product_id
      UNION ALL SELECT date, 0, 0, amount FROM expenses
      UNION ALL SELECT date, 0, 0, amount FROM x WHERE status = 'accepted'),
p AS (SELECT 'monthly' AS grain, CAST(date_trunc('month', date) AS DATE) AS period_start, r, c, e FROM m
      UNION ALL SELECT 'yearly', CAST(date_trunc('year', date) AS DATE), r, c, e FROM m)
SELECT grain, period_start, CAST(sum(r) AS DECIMAL(38,2)) AS revenue, CAST(coalesce(sum(c), 0) AS DECIMAL(38,2)) AS cogs,
       CAST(sum(e) AS DECIMAL(38,2)) AS expenses, CAST(sum(r) - coalesce(sum(c), 0) - sum(e) AS DECIMAL(38,2)) AS net_profit
FROM p GROUP BY 1, 2
"""
