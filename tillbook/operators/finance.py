"""Profit and loss, margins and revenue mixes.

Revenue sums ``total_price`` of takings, with or without a product.  The cost
of goods sums ``quantity x cost_price`` at the product's *current* cost over
takings whose product exists.  Expenses never include the cost of goods.

Plan shape: takings are first reduced to one row per (period, product) by a
partial + final hash aggregate, and only that reduction is joined with the
catalogue.  ``sum(quantity) x cost`` equals ``sum(quantity x cost)`` exactly
in decimal arithmetic, so nothing is lost, while the join no longer sees a
row per taking: a product holding a third of all takings costs one row per
period, not a third of the table in one join task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.periods import Period, in_period, period_start
from tillbook.operators.common import count_of, money, product_costs
from tillbook.vocabulary import PAYMENT_TYPES


def _revenue_and_cogs(takings: DataFrame, products: DataFrame, keys: list[str]) -> DataFrame:
    """Revenue, cost of goods and row counts per group of ``keys``."""
    per_product = (takings.groupBy(*keys, "product_id")
                   .agg(F.sum("total_price").alias("revenue"),
                        F.sum("quantity").alias("units"),
                        F.count(F.lit(1)).alias("entries")))
    costed = per_product.join(product_costs(products), "product_id", "left")
    return costed.groupBy(*keys).agg(
        F.sum("revenue").alias("revenue"),
        F.sum(F.col("units") * F.col("cost_price")).alias("cogs"),
        F.sum("entries").alias("entries"))


def _with_net_profit(df: DataFrame) -> DataFrame:
    return (df.withColumn("revenue", money("revenue"))
              .withColumn("cogs", money("cogs"))
              .withColumn("expenses", money("expenses"))
              .withColumn("net_profit", (F.col("revenue") - F.col("cogs") - F.col("expenses")).cast("decimal(38,2)")))


def profit_summary(takings: DataFrame, expenses: DataFrame, products: DataFrame, period: Period) -> DataFrame:
    """Exactly one row: period_start, revenue, cogs, expenses, net_profit for one period.

    Per-product sales and the expenses are unioned into one frame and reduced
    by a single global aggregate, which always yields one row.
    """
    t = takings.where(in_period("date", period))
    e = expenses.where(in_period("date", period))
    sales = _revenue_and_cogs(t, products, []).select(
        "revenue", "cogs", F.lit(None).cast("decimal(20,2)").alias("expenses"))
    spend = e.select(F.lit(None).cast("decimal(20,2)").alias("revenue"), F.lit(None).cast("decimal(31,2)").alias("cogs"),
                     F.col("amount").alias("expenses"))
    row = sales.unionByName(spend).agg(F.sum("revenue").alias("revenue"), F.sum("cogs").alias("cogs"),
                                       F.sum("expenses").alias("expenses"))
    return _with_net_profit(row).select(F.lit(period.start).alias("period_start"),
                                        "revenue", "cogs", "expenses", "net_profit")


def revenue(takings: DataFrame, period: Period) -> DataFrame:
    """One row: the period's revenue, with or without product (0 when none)."""
    return takings.where(in_period("date", period)).agg(money(F.sum("total_price")).alias("revenue"))


def expense_total(expenses: DataFrame, period: Period) -> DataFrame:
    """One row: the period's expenses, never including the cost of goods (0 when none)."""
    return expenses.where(in_period("date", period)).agg(money(F.sum("amount")).alias("expenses"))


def cogs(takings: DataFrame, products: DataFrame, period: Period) -> DataFrame:
    """One row: the period's cost of goods at current cost over takings of known products (0 when none)."""
    row = _revenue_and_cogs(takings.where(in_period("date", period)), products, [])
    return row.select(money("cogs").alias("cogs"))


def profit_by_period(takings: DataFrame, expenses: DataFrame, products: DataFrame, grain: str) -> DataFrame:
    """One row per period of ``grain`` with any taking or expense: period_start and the four figures.

    Costed per-(period, product) sales and raw expense rows are unioned and
    reduced by one aggregate on the period, so no join between the two
    sides is needed.
    """
    t = takings.withColumn("period_start", period_start("date", grain))
    per_product = (t.groupBy("period_start", "product_id")
                    .agg(F.sum("total_price").alias("revenue"), F.sum("quantity").alias("units")))
    sales = (per_product.join(product_costs(products), "product_id", "left")
                        .select("period_start", "revenue",
                                (F.col("units") * F.col("cost_price")).alias("cogs"),
                                F.lit(None).cast("decimal(10,2)").alias("expenses")))
    spend = expenses.select(period_start("date", grain).alias("period_start"),
                            F.lit(None).cast("decimal(20,2)").alias("revenue"),
                            F.lit(None).cast("decimal(31,2)").alias("cogs"), F.col("amount").alias("expenses"))
    both = sales.unionByName(spend).groupBy("period_start").agg(
        F.sum("revenue").alias("revenue"), F.sum("cogs").alias("cogs"), F.sum("expenses").alias("expenses"))
    return _with_net_profit(both).select("period_start", "revenue", "cogs", "expenses", "net_profit")


def ytd_profit_by_month(takings: DataFrame, expenses: DataFrame, products: DataFrame) -> DataFrame:
    """Monthly profit and loss with the running year-to-date net profit."""
    monthly = profit_by_period(takings, expenses, products, "monthly").withColumnRenamed("period_start", "month_start")
    # At most twelve rows per window partition.
    ytd = Window.partitionBy(F.year("month_start")).orderBy("month_start").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.withColumn("ytd_net_profit", F.sum("net_profit").over(ytd).cast("decimal(38,2)"))


def cash_position_by_day(takings: DataFrame, expenses: DataFrame) -> DataFrame:
    """Takings by payment type and expenses per day, with running balances for reconciling the till.

    Expenses are paid in cash.  ``cash_balance`` is cash takings minus expenses up to and including the day,
    ``total_balance`` counts every payment type.  The running sums see one row per day, never the ledger's rows.
    """
    cash, transfer = PAYMENT_TYPES
    kind, price = F.col("payment_type"), F.col("total_price")
    none = F.lit(0).cast("decimal(10,2)")
    other = kind.isNull() | ~kind.isin(cash, transfer)
    paid = takings.select(F.col("date").alias("day"), F.when(kind == cash, price).otherwise(none).alias("cash_in"),
                          F.when(kind == transfer, price).otherwise(none).alias("transfer_in"),
                          F.when(other, price).otherwise(none).alias("other_in"), none.alias("expenses"))
    spent = expenses.select(F.col("date").alias("day"), none.alias("cash_in"), none.alias("transfer_in"),
                            none.alias("other_in"), F.col("amount").alias("expenses"))
    parts = ["cash_in", "transfer_in", "other_in", "expenses"]
    days = paid.unionByName(spent).groupBy("day").agg(*[F.sum(c).alias(c) for c in parts])
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    cash_left = F.col("cash_in") - F.col("expenses")
    return days.select("day", *[money(c).alias(c) for c in parts],
                       F.sum(cash_left).over(so_far).cast("decimal(38,2)").alias("cash_balance"),
                       F.sum(cash_left + F.col("transfer_in") + F.col("other_in")).over(so_far)
                       .cast("decimal(38,2)").alias("total_balance"))


#: ``$cash`` and ``$transfer`` are the stored payment types.
CASH_POSITION_BY_DAY_SQL = """
WITH moves AS (
    SELECT date AS day, total_price * CAST(payment_type IS NOT DISTINCT FROM '$cash' AS INTEGER) AS cash_in,
           total_price * CAST(payment_type IS NOT DISTINCT FROM '$transfer' AS INTEGER) AS transfer_in,
           total_price AS total_in, 0 AS expenses FROM takings
    UNION ALL SELECT date, 0, 0, 0, amount FROM expenses),
days AS (SELECT day, sum(cash_in) AS c, sum(transfer_in) AS t, sum(total_in) AS a, sum(expenses) AS e FROM moves GROUP BY day)
SELECT day, CAST(c AS DECIMAL(38,2)) AS cash_in, CAST(t AS DECIMAL(38,2)) AS transfer_in,
       CAST(a - c - t AS DECIMAL(38,2)) AS other_in, CAST(e AS DECIMAL(38,2)) AS expenses,
       CAST(sum(c - e) OVER (ORDER BY day) AS DECIMAL(38,2)) AS cash_balance,
       CAST(sum(a - e) OVER (ORDER BY day) AS DECIMAL(38,2)) AS total_balance
FROM days
"""


def revenue_by_month(takings: DataFrame) -> DataFrame:
    return (takings.groupBy(period_start("date", "monthly").alias("month_start"))
                   .agg(F.sum("total_price").alias("revenue")))


def year_over_year_revenue(takings: DataFrame) -> DataFrame:
    """Each month's revenue beside the same month one year earlier (0 if none)."""
    monthly = revenue_by_month(takings)
    prior = monthly.select(F.add_months("month_start", 12).alias("month_start"),
                           F.col("revenue").alias("prior_revenue"))
    out = monthly.join(prior, "month_start", "left")
    return out.select("month_start", money("revenue").alias("revenue"),
                      money("prior_revenue").alias("prior_revenue"),
                      (money("revenue") - money("prior_revenue")).cast("decimal(38,2)").alias("change"))


def revenue_mix_by_month(takings: DataFrame, column: str) -> DataFrame:
    """Revenue and entry counts per month and stored value of ``column`` (NULL is its own group)."""
    return (takings.groupBy(period_start("date", "monthly").alias("month_start"), column)
                   .agg(money(F.sum("total_price")).alias("revenue"), F.count(F.lit(1)).alias("entries")))


def _named_margin(takings: DataFrame, products: DataFrame, keys: list[str], extra: list[str]) -> DataFrame:
    monthly = takings.where(F.col("product_id").isNotNull()).withColumn("month_start", period_start("date", "monthly"))
    per_product = (monthly.groupBy("month_start", "product_id")
                          .agg(F.sum("quantity").alias("units"), F.sum("total_price").alias("revenue")))
    catalogue = products.select(F.col("id").alias("product_id"), "cost_price", *extra)
    costed = per_product.join(catalogue, "product_id", "inner")
    out = costed.groupBy(*keys).agg(
        F.sum("units").alias("units"),
        F.sum("revenue").alias("revenue"),
        F.sum(F.col("units") * F.col("cost_price")).alias("cogs"))
    return (out.withColumn("units", count_of("units"))
               .withColumn("revenue", money("revenue"))
               .withColumn("cogs", money("cogs"))
               .withColumn("gross_margin", (F.col("revenue") - F.col("cogs")).cast("decimal(38,2)")))


def category_margin_by_month(takings: DataFrame, products: DataFrame) -> DataFrame:
    """Units, revenue, cost of goods and gross margin per month and product category."""
    return _named_margin(takings, products, ["month_start", "category"], ["category"])


def product_margin_by_month(takings: DataFrame, products: DataFrame) -> DataFrame:
    """Units, revenue, cost of goods and gross margin per month and product, with its name."""
    out = _named_margin(takings, products, ["month_start", "product_id", "name"], ["name"])
    return out.select("month_start", "product_id", "name", "units", "revenue", "cogs", "gross_margin")


def costed_sales(takings: DataFrame, products: DataFrame) -> DataFrame:
    """Each taking of a known product with its name and exact line cost at the current cost price.

    A row-level join: Catalyst broadcasts the catalogue when its size estimate
    is under the broadcast threshold; otherwise it is a sort-merge join whose
    skewed partitions (a hot product) adaptive execution splits across tasks.
    """
    catalogue = products.select(F.col("id").alias("product_id"), "name", "cost_price")
    joined = takings.where(F.col("product_id").isNotNull()).join(catalogue, "product_id", "inner")
    return joined.select("id", "product_id", "name", "quantity", "total_price", "cost_price",
                         (F.col("quantity") * F.col("cost_price")).cast("decimal(21,2)").alias("line_cost"),
                         "date")


def off_price_takings(takings: DataFrame, products: DataFrame) -> DataFrame:
    """Takings of known products whose total differs from quantity x current selling price."""
    catalogue = products.select(F.col("id").alias("product_id"), "selling_price")
    joined = takings.where(F.col("product_id").isNotNull()).join(catalogue, "product_id", "inner")
    list_total = (F.col("quantity") * F.col("selling_price")).cast("decimal(21,2)")
    return (joined.withColumn("list_total", list_total)
                  .where(F.col("total_price") != F.col("list_total"))
                  .select("id", "product_id", "quantity", "total_price", "list_total",
                          (F.col("total_price") - F.col("list_total")).cast("decimal(22,2)").alias("difference")))


def refunds_by_month(takings: DataFrame) -> DataFrame:
    """Per month with takings: refund entries (negative totals), their amount, and gross sales before refunds."""
    negative = F.col("total_price") < F.lit(0)
    return (takings.groupBy(period_start("date", "monthly").alias("month_start"))
                   .agg(F.count(F.when(negative, True)).alias("refund_entries"),
                        money(F.sum(F.when(negative, F.col("total_price")))).alias("refund_amount"),
                        money(F.sum(F.when(~negative, F.col("total_price")))).alias("gross_sales")))


REFUNDS_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', date) AS DATE) AS month_start, count(*) FILTER (WHERE total_price < 0) AS refund_entries,
       CAST(coalesce(sum(total_price) FILTER (WHERE total_price < 0), 0) AS DECIMAL(38,2)) AS refund_amount,
       CAST(coalesce(sum(total_price) FILTER (WHERE total_price >= 0), 0) AS DECIMAL(38,2)) AS gross_sales
FROM takings GROUP BY 1
"""

PROFIT_SUMMARY_SQL = """
WITH t AS (SELECT * FROM takings WHERE date >= DATE '$start' AND date < DATE '$end'),
     e AS (SELECT * FROM expenses WHERE date >= DATE '$start' AND date < DATE '$end'),
     r AS (SELECT coalesce(sum(total_price), 0) AS revenue FROM t),
     c AS (SELECT coalesce(sum(t.quantity * p.cost_price), 0) AS cogs FROM t JOIN products p ON t.product_id = p.id),
     x AS (SELECT coalesce(sum(amount), 0) AS expenses FROM e)
SELECT DATE '$start' AS period_start,
       CAST(revenue AS DECIMAL(38,2)) AS revenue, CAST(cogs AS DECIMAL(38,2)) AS cogs,
       CAST(expenses AS DECIMAL(38,2)) AS expenses,
       CAST(revenue - cogs - expenses AS DECIMAL(38,2)) AS net_profit
FROM r, c, x
"""

#: Profit and loss per period; ``$period`` is a date expression of ``date``.
PROFIT_BY_PERIOD_SQL = """
WITH t AS (SELECT $period AS k, t.total_price, t.quantity * p.cost_price AS line_cost
           FROM takings t LEFT JOIN products p ON t.product_id = p.id),
     r AS (SELECT k, sum(total_price) AS revenue, sum(line_cost) AS cogs FROM t GROUP BY k),
     x AS (SELECT $period AS k, sum(amount) AS expenses FROM expenses GROUP BY k),
     j AS (SELECT coalesce(r.k, x.k) AS k, coalesce(revenue, 0) AS revenue, coalesce(cogs, 0) AS cogs,
                  coalesce(expenses, 0) AS expenses
           FROM r FULL OUTER JOIN x ON r.k = x.k)
SELECT k AS $key, CAST(revenue AS DECIMAL(38,2)) AS revenue, CAST(cogs AS DECIMAL(38,2)) AS cogs,
       CAST(expenses AS DECIMAL(38,2)) AS expenses, CAST(revenue - cogs - expenses AS DECIMAL(38,2)) AS net_profit
FROM j
"""

YTD_PROFIT_BY_MONTH_SQL = """
WITH m AS (""" + PROFIT_BY_PERIOD_SQL.replace("$period", "CAST(date_trunc('month', date) AS DATE)").replace("$key", "month_start") + """)
SELECT *, CAST(sum(net_profit) OVER (PARTITION BY year(month_start) ORDER BY month_start
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS ytd_net_profit
FROM m
"""

YEAR_OVER_YEAR_REVENUE_SQL = """
WITH m AS (SELECT CAST(date_trunc('month', date) AS DATE) AS month_start, sum(total_price) AS revenue
           FROM takings GROUP BY 1)
SELECT a.month_start, CAST(a.revenue AS DECIMAL(38,2)) AS revenue,
       CAST(coalesce(b.revenue, 0) AS DECIMAL(38,2)) AS prior_revenue,
       CAST(a.revenue - coalesce(b.revenue, 0) AS DECIMAL(38,2)) AS change
FROM m a LEFT JOIN m b ON b.month_start = CAST(a.month_start - INTERVAL 1 YEAR AS DATE)
"""

#: Revenue and entries per month and stored ``$column`` value.
REVENUE_MIX_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', date) AS DATE) AS month_start, $column,
       CAST(sum(total_price) AS DECIMAL(38,2)) AS revenue, count(*) AS entries
FROM takings GROUP BY 1, 2
"""

CATEGORY_MARGIN_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', t.date) AS DATE) AS month_start, p.category,
       CAST(sum(t.quantity) AS BIGINT) AS units, CAST(sum(t.total_price) AS DECIMAL(38,2)) AS revenue,
       CAST(sum(t.quantity * p.cost_price) AS DECIMAL(38,2)) AS cogs,
       CAST(sum(t.total_price) - sum(t.quantity * p.cost_price) AS DECIMAL(38,2)) AS gross_margin
FROM takings t JOIN products p ON t.product_id = p.id
GROUP BY 1, 2
"""

PRODUCT_MARGIN_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', t.date) AS DATE) AS month_start, p.id AS product_id, p.name,
       CAST(sum(t.quantity) AS BIGINT) AS units, CAST(sum(t.total_price) AS DECIMAL(38,2)) AS revenue,
       CAST(sum(t.quantity * p.cost_price) AS DECIMAL(38,2)) AS cogs,
       CAST(sum(t.total_price) - sum(t.quantity * p.cost_price) AS DECIMAL(38,2)) AS gross_margin
FROM takings t JOIN products p ON t.product_id = p.id
GROUP BY 1, 2, 3
"""

COSTED_SALES_SQL = """
SELECT t.id, t.product_id, p.name, t.quantity, t.total_price, p.cost_price,
       CAST(t.quantity * p.cost_price AS DECIMAL(21,2)) AS line_cost, t.date
FROM takings t JOIN products p ON t.product_id = p.id
"""

OFF_PRICE_TAKINGS_SQL = """
SELECT t.id, t.product_id, t.quantity, t.total_price,
       CAST(t.quantity * p.selling_price AS DECIMAL(21,2)) AS list_total,
       CAST(t.total_price - t.quantity * p.selling_price AS DECIMAL(22,2)) AS difference
FROM takings t JOIN products p ON t.product_id = p.id
WHERE t.total_price <> t.quantity * p.selling_price
"""
