"""Stock on hand from the IN/OUT movement ledger.

Stock is never stored: it is the sum of IN quantities minus the sum of OUT
quantities over all of a product's movements, whatever their date (future
and backdated rows count).  Every operator here reduces the ledger to one row
per product (or per product and day) with a partial + final hash aggregate
*before* joining the catalogue, so a product that holds a third of all
movements costs one row per map task, not a third of the ledger in one join
task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.operators.common import money


def signed_quantity(type_col: str = "type", quantity: str = "quantity") -> Column:
    """+quantity for IN, -quantity for OUT, 0 for any other type."""
    q = F.col(quantity)
    return (F.when(F.col(type_col) == F.lit("IN"), q)
             .when(F.col(type_col) == F.lit("OUT"), -q)
             .otherwise(F.lit(0)))


def stock_balance(inventory: DataFrame) -> DataFrame:
    """``product_id, stock_in, stock_out, current_stock`` per product occurring in the ledger."""
    q = F.col("quantity")
    totals = inventory.groupBy("product_id").agg(
        F.sum(F.when(F.col("type") == F.lit("IN"), q)).alias("stock_in"),
        F.sum(F.when(F.col("type") == F.lit("OUT"), q)).alias("stock_out"))
    stock_in = F.coalesce("stock_in", F.lit(0)).cast("bigint")
    stock_out = F.coalesce("stock_out", F.lit(0)).cast("bigint")
    return totals.select("product_id", stock_in.alias("stock_in"), stock_out.alias("stock_out"),
                         (stock_in - stock_out).alias("current_stock"))


def current_stock(inventory: DataFrame) -> DataFrame:
    """``product_id, current_stock`` per product occurring in the ledger."""
    return inventory.groupBy("product_id").agg(F.sum(signed_quantity()).cast("bigint").alias("current_stock"))


def stock_status(stock: Column | str = "current_stock", threshold: Column | str = "low_stock_threshold") -> Column:
    """``out`` when stock <= 0, else ``low`` when stock <= threshold, else ``ok``."""
    s = F.col(stock) if isinstance(stock, str) else stock
    t = F.col(threshold) if isinstance(threshold, str) else threshold
    return F.when(s <= F.lit(0), F.lit("out")).when(s <= t, F.lit("low")).otherwise(F.lit("ok"))


def products_with_stock(products: DataFrame, inventory: DataFrame) -> DataFrame:
    """Every product with ``current_stock`` (0 if it never moved); movements of unknown products are ignored."""
    stock = current_stock(inventory).withColumnRenamed("product_id", "id")
    return (products.join(stock, "id", "left")
                    .withColumn("current_stock", F.coalesce("current_stock", F.lit(0)).cast("bigint")))


def catalog_with_stock(products: DataFrame, inventory: DataFrame) -> DataFrame:
    """All product columns plus ``current_stock`` and ``status``."""
    return products_with_stock(products, inventory).withColumn("status", stock_status())


def low_stock(products: DataFrame, inventory: DataFrame) -> DataFrame:
    """Products whose stock is at or below their threshold, including never-stocked ones."""
    return (products_with_stock(products, inventory)
            .where(F.col("current_stock") <= F.col("low_stock_threshold"))
            .select("id", "name", "category", "low_stock_threshold", "current_stock"))


def never_stocked(products: DataFrame, inventory: DataFrame) -> DataFrame:
    """Catalogue products with no movement at all."""
    moved = inventory.select(F.col("product_id").alias("id")).distinct()
    return products.join(moved, "id", "left_anti").select("id", "name", "category")


def stock_valuation(products: DataFrame, inventory: DataFrame) -> DataFrame:
    """Each product's stock valued exactly at its current cost price (negative stock, negative value)."""
    stocked = products_with_stock(products, inventory)
    return stocked.select("id", "name", "category", "current_stock", "cost_price",
                          money(F.col("current_stock") * F.col("cost_price")).alias("stock_value"))


def stock_by_category(products: DataFrame, inventory: DataFrame) -> DataFrame:
    """Per exact category: products, units, stock value and counts of out-of-stock and low products."""
    stocked = products_with_stock(products, inventory)
    s, t = F.col("current_stock"), F.col("low_stock_threshold")
    return stocked.groupBy("category").agg(
        F.count(F.lit(1)).alias("products"),
        F.sum(s).cast("bigint").alias("units"),
        money(F.sum(s * F.col("cost_price"))).alias("stock_value"),
        F.count(F.when(s <= 0, True)).alias("out_count"),
        F.count(F.when((s > 0) & (s <= t), True)).alias("low_count"))


def daily_stock_history(inventory: DataFrame) -> DataFrame:
    """End-of-day stock per product for each date on which it moved (date order, not id order).

    The window runs over one row per (product, date), so a partition holds at
    most as many rows as there are distinct business dates.
    """
    daily = inventory.groupBy("product_id", "date").agg(F.sum(signed_quantity()).cast("bigint").alias("net_change"))
    upto = Window.partitionBy("product_id").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("closing_stock", F.sum("net_change").over(upto).cast("bigint"))


def first_negative_stock(inventory: DataFrame) -> DataFrame:
    """Per product whose end-of-day stock went below zero: the first such date, that stock, and the count of such days."""
    negative = daily_stock_history(inventory).where(F.col("closing_stock") < 0)
    first = F.min(F.struct("date", "closing_stock")).alias("first")
    return (negative.groupBy("product_id").agg(first, F.count(F.lit(1)).alias("days_negative"))
                    .select("product_id", F.col("first.date").alias("first_date"),
                            F.col("first.closing_stock").alias("stock"), "days_negative"))


def sales_vs_movements_by_month(takings: DataFrame, inventory: DataFrame) -> DataFrame:
    """Units sold beside units booked OUT per product and month (catalogue not required).

    Both sides are projected to ``product_id, month_start, sold, out`` and
    reduced by one aggregate, instead of joining two aggregates.
    """
    month = F.trunc("date", "month").alias("month_start")
    sold = (takings.where(F.col("product_id").isNotNull())
                   .select("product_id", month, F.col("quantity").alias("sold"), F.lit(None).cast("int").alias("out")))
    out = (inventory.where(F.col("type") == F.lit("OUT"))
                    .select("product_id", month, F.lit(None).cast("int").alias("sold"), F.col("quantity").alias("out")))
    both = sold.unionByName(out).groupBy("product_id", "month_start").agg(
        F.sum("sold").alias("units_sold"), F.sum("out").alias("units_out"))
    units_sold = F.coalesce("units_sold", F.lit(0)).cast("bigint")
    units_out = F.coalesce("units_out", F.lit(0)).cast("bigint")
    return both.select("product_id", "month_start", units_sold.alias("units_sold"), units_out.alias("units_out"),
                       (units_sold - units_out).alias("difference"))


_CURRENT_STOCK_CTE = """
s AS (SELECT product_id, sum(CASE WHEN type = 'IN' THEN quantity WHEN type = 'OUT' THEN -quantity ELSE 0 END) AS stock
      FROM inventory GROUP BY product_id),
ps AS (SELECT p.*, CAST(coalesce(s.stock, 0) AS BIGINT) AS current_stock FROM products p LEFT JOIN s ON s.product_id = p.id)
"""

STOCK_BALANCE_SQL = """
SELECT product_id,
       CAST(coalesce(sum(CASE WHEN type = 'IN' THEN quantity END), 0) AS BIGINT) AS stock_in,
       CAST(coalesce(sum(CASE WHEN type = 'OUT' THEN quantity END), 0) AS BIGINT) AS stock_out,
       CAST(coalesce(sum(CASE WHEN type = 'IN' THEN quantity END), 0)
            - coalesce(sum(CASE WHEN type = 'OUT' THEN quantity END), 0) AS BIGINT) AS current_stock
FROM inventory GROUP BY product_id
"""

CATALOG_WITH_STOCK_SQL = "WITH " + _CURRENT_STOCK_CTE + """
SELECT id, name, category, cost_price, selling_price, low_stock_threshold, current_stock,
       CASE WHEN current_stock <= 0 THEN 'out' WHEN current_stock <= low_stock_threshold THEN 'low' ELSE 'ok' END AS status
FROM ps
"""

LOW_STOCK_ALERTS_SQL = "WITH " + _CURRENT_STOCK_CTE + """
SELECT id, name, category, low_stock_threshold, current_stock FROM ps WHERE current_stock <= low_stock_threshold
"""

STOCK_VALUATION_SQL = "WITH " + _CURRENT_STOCK_CTE + """
SELECT id, name, category, current_stock, cost_price, CAST(current_stock * cost_price AS DECIMAL(38,2)) AS stock_value
FROM ps
"""

STOCK_BY_CATEGORY_SQL = "WITH " + _CURRENT_STOCK_CTE + """
SELECT category, count(*) AS products, CAST(sum(current_stock) AS BIGINT) AS units,
       CAST(sum(current_stock * cost_price) AS DECIMAL(38,2)) AS stock_value,
       count(*) FILTER (WHERE current_stock <= 0) AS out_count,
       count(*) FILTER (WHERE current_stock > 0 AND current_stock <= low_stock_threshold) AS low_count
FROM ps GROUP BY category
"""

NEVER_STOCKED_PRODUCTS_SQL = """
SELECT id, name, category FROM products p
WHERE NOT EXISTS (SELECT 1 FROM inventory i WHERE i.product_id = p.id)
"""

DAILY_STOCK_HISTORY_SQL = """
WITH d AS (SELECT product_id, date,
                  sum(CASE WHEN type = 'IN' THEN quantity WHEN type = 'OUT' THEN -quantity ELSE 0 END) AS net_change
           FROM inventory GROUP BY 1, 2)
SELECT product_id, date, CAST(net_change AS BIGINT) AS net_change,
       CAST(sum(net_change) OVER (PARTITION BY product_id ORDER BY date
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS closing_stock
FROM d
"""

FIRST_NEGATIVE_STOCK_SQL = """
WITH h AS (""" + DAILY_STOCK_HISTORY_SQL + """),
     n AS (SELECT * FROM h WHERE closing_stock < 0)
SELECT product_id, min(date) AS first_date, arg_min(closing_stock, date) AS stock, count(*) AS days_negative
FROM n GROUP BY product_id
"""

SALES_VS_MOVEMENTS_BY_MONTH_SQL = """
WITH s AS (SELECT product_id, CAST(date_trunc('month', date) AS DATE) AS month_start, sum(quantity) AS units_sold
           FROM takings WHERE product_id IS NOT NULL GROUP BY 1, 2),
     o AS (SELECT product_id, CAST(date_trunc('month', date) AS DATE) AS month_start, sum(quantity) AS units_out
           FROM inventory WHERE type = 'OUT' GROUP BY 1, 2)
SELECT coalesce(s.product_id, o.product_id) AS product_id, coalesce(s.month_start, o.month_start) AS month_start,
       CAST(coalesce(units_sold, 0) AS BIGINT) AS units_sold, CAST(coalesce(units_out, 0) AS BIGINT) AS units_out,
       CAST(coalesce(units_sold, 0) - coalesce(units_out, 0) AS BIGINT) AS difference
FROM s FULL OUTER JOIN o ON s.product_id = o.product_id AND s.month_start = o.month_start
"""


def stock_on_hand_by_lot(inventory: DataFrame, as_of: dt.date) -> DataFrame:
    """Receipts with units left when each product's uses take from its oldest receipts first.

    A receipt is a row that raises stock, a use one that lowers it; all uses count, whatever their dates.  Running
    totals are taken over a product's dates, then over the ids within a date, so no task sees a product's whole ledger.
    """
    change = signed_quantity(quantity="_units")
    rows = inventory.withColumn("_units", F.col("quantity").cast("long")).withColumn("change", change)
    days = rows.groupBy("product_id", "date").agg(F.sum(F.greatest("change", F.lit(0))).alias("received"),
                                                  F.sum(F.least("change", F.lit(0))).alias("used"))
    product = Window.partitionBy("product_id")
    so_far = F.sum("received").over(product.orderBy("date").rowsBetween(Window.unboundedPreceding, 0))
    # What the receipts up to the end of a date leave once all uses are served, and how much of it was there before.
    left = days.select("product_id", "date", "received", (so_far + F.sum("used").over(product)).alias("left"))
    open_days = left.where("left > 0 AND received > 0").select("product_id", "date", (F.col("left") - F.col("received")).alias("before"))
    within = Window.partitionBy("product_id", "date").orderBy("id").rowsBetween(Window.unboundedPreceding, 0)
    receipts = (rows.where("change > 0").join(open_days, ["product_id", "date"])
                    .withColumn("remaining", F.least("change", F.col("before") + F.sum("change").over(within))))
    return receipts.where("remaining > 0").select(
        "id", "product_id", "date", F.col("change").alias("received"), "remaining",
        F.date_diff(F.lit(as_of), F.col("date")).alias("age_days"))


#: ``$as_of`` is the date that ages are counted to.
STOCK_ON_HAND_BY_LOT_SQL = """
WITH m AS (SELECT id, product_id, date, CASE type WHEN 'IN' THEN quantity WHEN 'OUT' THEN -quantity ELSE 0 END AS change
           FROM inventory),
r AS (SELECT *, sum(greatest(change, 0)) OVER (PARTITION BY product_id ORDER BY date, id)
                + sum(least(change, 0)) OVER (PARTITION BY product_id) AS after_uses FROM m)
SELECT id, product_id, date, CAST(change AS BIGINT) AS received, CAST(least(change, after_uses) AS BIGINT) AS remaining,
       CAST(DATE '$as_of' - date AS INTEGER) AS age_days
FROM r WHERE change > 0 AND after_uses > 0
"""
