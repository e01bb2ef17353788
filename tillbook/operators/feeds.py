"""Activity logs and the most recent entries.

"Recent" means highest id (entry order), not latest business date.  Top-n is a
per-partition top-n followed by one merge of n rows per partition
(``TakeOrderedAndProject``), never a global sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.vocabulary import NO_PRODUCT

#: Feed length returned by default.
RECENT_ROWS = 50


def movement_log(inventory: DataFrame, products: DataFrame) -> DataFrame:
    """Every movement of an existing product with ``product_name`` and ``category``."""
    catalogue = products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"), "category")
    return (inventory.join(catalogue, "product_id", "inner")
                     .select("id", "product_id", "type", "quantity", "note", "date", "product_name", "category"))


def sales_log(takings: DataFrame, products: DataFrame) -> DataFrame:
    """Every taking with ``product_name``, or '-' for amount-only and unknown-product entries."""
    catalogue = products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"))
    return (takings.join(catalogue, "product_id", "left")
                   .select("id", "product_id", "quantity", "total_price", "payment_type", "sale_type", "date",
                           F.coalesce("product_name", F.lit(NO_PRODUCT)).alias("product_name")))


def _ranked(top: DataFrame) -> DataFrame:
    # ``top`` holds at most n rows, so one window partition is bounded by n.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("id"))).cast("int"))


def _newest(df: DataFrame, keys: DataFrame, n: int) -> DataFrame:
    """Rows of ``df`` from the n-th highest id of ``keys`` on.

    Only the key columns are read to find that id; the comparison with it
    reaches the scan, which then skips all older row groups.
    """
    lowest = keys.select("id").orderBy(F.desc("id")).limit(n).agg(F.min("id")).first()[0]
    return df.where(F.col("id") >= F.lit(lowest)) if lowest is not None else df.limit(0)


def recent_movements(inventory: DataFrame, products: DataFrame, n: int = RECENT_ROWS) -> DataFrame:
    """The n highest-id movements of existing products, with name and category; rank 1 is the newest.

    The limit follows the join, because the join can drop rows.
    """
    known = inventory.select("id", "product_id").join(products.select(F.col("id").alias("product_id")), "product_id", "left_semi")
    top = movement_log(_newest(inventory, known, n), products).orderBy(F.desc("id")).limit(n)
    return _ranked(top).select("rank", "id", "product_id", "type", "quantity", "note", "date",
                               "product_name", "category")


def recent_sales(takings: DataFrame, products: DataFrame, n: int = RECENT_ROWS) -> DataFrame:
    """The n highest-id takings with product name or '-'; the limit runs before the lookup join."""
    top = _newest(takings, takings, n).orderBy(F.desc("id")).limit(n)
    return _ranked(sales_log(top, products)).select(
        "rank", "id", "product_id", "quantity", "total_price", "payment_type", "sale_type", "date", "product_name")


def recent_expenses(expenses: DataFrame, n: int = RECENT_ROWS) -> DataFrame:
    """The n highest-id expenses; rank 1 is the newest."""
    return _ranked(_newest(expenses, expenses, n).orderBy(F.desc("id")).limit(n)).select("rank", "id", "description", "amount", "date")


MOVEMENT_LOG_SQL = """
SELECT i.id, i.product_id, i.type, i.quantity, i.note, i.date, p.name AS product_name, p.category
FROM inventory i JOIN products p ON i.product_id = p.id
"""

SALES_LOG_SQL = """
SELECT t.id, t.product_id, t.quantity, t.total_price, t.payment_type, t.sale_type, t.date,
       coalesce(p.name, '-') AS product_name
FROM takings t LEFT JOIN products p ON t.product_id = p.id
"""

RECENT_MOVEMENTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY id DESC) AS INTEGER) AS rank, *
FROM (""" + MOVEMENT_LOG_SQL + """) m
QUALIFY rank <= $n
"""

RECENT_SALES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY id DESC) AS INTEGER) AS rank, *
FROM (""" + SALES_LOG_SQL + """) s
QUALIFY rank <= $n
"""

RECENT_EXPENSES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY id DESC) AS INTEGER) AS rank, id, description, amount, date
FROM expenses
QUALIFY rank <= $n
"""
