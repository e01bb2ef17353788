"""Expense breakdowns by exact description, with whole-number shares.

A label's share is ``floor(amount / total x 100 + 0.5)`` computed in double
precision after exact decimal sums, and 0 when the total is not positive.
Shares need not add up to 100.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.periods import Period, in_period, period_start
from tillbook.operators.common import money


def share_pct(amount: Column | str, total: Column | str) -> Column:
    """Whole-number percentage of ``amount`` in ``total``; 0 when the total is not positive."""
    a = F.col(amount) if isinstance(amount, str) else amount
    t = F.col(total) if isinstance(total, str) else total
    pct = F.floor(a.cast("double") / t.cast("double") * F.lit(100.0) + F.lit(0.5))
    return F.when(t <= F.lit(0), F.lit(0)).otherwise(pct).cast("int")


def expense_share(breakdown: DataFrame) -> DataFrame:
    """Add the overall ``total``, ``labels`` and each row's ``share_pct`` to a ``label, amount`` breakdown."""
    totals = breakdown.agg(F.sum("amount").alias("total"), F.count(F.lit(1)).alias("labels"))
    joined = breakdown.join(F.broadcast(totals))  # one row
    return joined.select("label", money("amount").alias("amount"), money("total").alias("total"),
                         "labels", share_pct("amount", "total").alias("share_pct"))


def expense_breakdown(expenses: DataFrame, period: Period) -> DataFrame:
    """Per exact description of the period's expenses: amount, total, labels, share_pct."""
    by_label = (expenses.where(in_period("date", period))
                        .groupBy(F.col("description").alias("label"))
                        .agg(F.sum("amount").alias("amount")))
    return expense_share(by_label)


def expense_breakdown_by_period(expenses: DataFrame, grain: str, key_name: str = "month_start") -> DataFrame:
    """Per period and exact description: amount and its share of the period's total."""
    by_label = (expenses.groupBy(period_start("date", grain).alias(key_name), F.col("description").alias("label"))
                        .agg(F.sum("amount").alias("amount")))
    totals = by_label.groupBy(key_name).agg(F.sum("amount").alias("total"))
    joined = by_label.join(totals, key_name, "inner")
    return joined.select(key_name, "label", money("amount").alias("amount"),
                         share_pct("amount", "total").alias("share_pct"))


EXPENSE_BREAKDOWN_SQL = """
WITH b AS (SELECT description AS label, sum(amount) AS amount FROM expenses
           WHERE date >= DATE '$start' AND date < DATE '$end' GROUP BY 1),
     t AS (SELECT sum(amount) AS total, count(*) AS labels FROM b)
SELECT label, CAST(amount AS DECIMAL(38,2)) AS amount, CAST(total AS DECIMAL(38,2)) AS total, labels,
       CAST(CASE WHEN total <= 0 THEN 0
                 ELSE floor(CAST(amount AS DOUBLE) / CAST(total AS DOUBLE) * 100 + 0.5) END AS INTEGER) AS share_pct
FROM b, t
"""

EXPENSE_BREAKDOWN_BY_MONTH_SQL = """
WITH b AS (SELECT CAST(date_trunc('month', date) AS DATE) AS month_start, description AS label, sum(amount) AS amount
           FROM expenses GROUP BY 1, 2),
     t AS (SELECT month_start, sum(amount) AS total FROM b GROUP BY 1)
SELECT b.month_start, label, CAST(amount AS DECIMAL(38,2)) AS amount,
       CAST(CASE WHEN total <= 0 THEN 0
                 ELSE floor(CAST(amount AS DOUBLE) / CAST(total AS DOUBLE) * 100 + 0.5) END AS INTEGER) AS share_pct
FROM b JOIN t ON b.month_start = t.month_start
"""
