"""Closing the books: every intake applied to the stored tables in one run."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators import ingest, maintain
from tillbook.operators.finance import profit_by_period
from tillbook.plans import intake
from tillbook.session import new_run_dir
from tillbook.sources.sinks import write_table
from tillbook.sources.tables import read_table


def close_books(spark: SparkSession, folder: str, today: dt.date, state_dir: str | None = None) -> DataFrame:
    """Record all requests, then apply the deletions, and return profit and loss per month.

    Movements, sales and expenses go through their own intakes, which keep their decisions in ``state_dir``, so a run
    after a stop applies no request twice.  Catalogue edits and deletions are worked out from the tables as given.
    Each run writes its four tables and the rejected edits below ``state_dir`` in a new folder of ``books``.

    Requests know only the products and expenses of the given tables.  New products get ids that no stored row names,
    so a row of an unknown product doesn't become theirs.
    """
    state = state_dir or new_run_dir(spark, "close_books")
    books = f"{state}/books/{uuid.uuid4().hex}"
    products, inventory, takings, expenses, changes, product_deletions, expense_deletions = (
        read_table(spark, folder, name) for name in ("products", "inventory", "takings", "expenses", "product_changes",
                                                     "product_deletions", "expense_deletions"))
    intake.ingest_movements(spark, folder, today, f"{state}/movements")
    intake.ingest_sales(spark, folder, today, f"{state}/sales")
    intake.ingest_expenses(spark, folder, today, f"{state}/expenses")

    def appended(name: str) -> DataFrame:
        return intake.appended_rows(spark, f"{state}/{name}")

    named = F.col("product_id").alias("id")
    used = products.select("id").union(inventory.select(named)).union(takings.select(named))
    doomed = product_deletions.join(products.select(F.col("id").alias("product_id")), "product_id", "left_semi")
    edits = ingest.clean_product_changes(ingest.distinct_requests(changes))
    catalogue, not_found, invalid = maintain.apply_product_changes(products, edits, used)
    write_table(not_found, f"{books}/not_found")
    write_table(invalid, f"{books}/quarantine")
    report, catalogue, inventory, takings = maintain.delete_products(
        catalogue, inventory.unionByName(appended("movements")), takings.unionByName(appended("sales")), doomed)
    # New expenses come in after the deletion, as an unknown id that was to go may be theirs by now.
    expenses = maintain.delete_expenses(expenses, expense_deletions)[1].unionByName(appended("expenses"))
    tables = {"products": catalogue, "inventory": inventory, "takings": takings, "expenses": expenses, "deletions": report}
    for name, rows in tables.items():
        tables[name] = spark.read.parquet(write_table(rows, f"{books}/{name}"))
    return profit_by_period(tables["takings"], tables["expenses"], tables["products"], "monthly").withColumnRenamed(
        "period_start", "month_start")


#: ``$today`` is the date that blank request dates take.
CLOSE_BOOKS_SQL = f"""
WITH s AS ({ingest.INGEST_SALES_SQL}), x AS ({ingest.INGEST_EXPENSES_SQL}), u AS ({ingest.UPSERT_PRODUCTS_SQL}),
gone AS (SELECT product_id FROM product_deletions WHERE product_id IN (SELECT id FROM products)),
t AS (SELECT date, product_id, quantity, total_price FROM takings
      UNION ALL SELECT date, product_id, quantity, total_price FROM s WHERE status = 'accepted'),
m AS (
  SELECT t.date, total_price AS r, CASE WHEN u.id IN (SELECT id FROM products) THEN quantity * cost_price END AS c, 0 AS e
  FROM t LEFT JOIN u ON u.id = t.product_id WHERE t.product_id IS NULL OR t.product_id NOT IN (SELECT * FROM gone)
  UNION ALL SELECT date, 0, 0, amount FROM expenses WHERE id NOT IN (SELECT expense_id FROM expense_deletions)
  UNION ALL SELECT date, 0, 0, amount FROM x WHERE status = 'accepted'),
g AS (SELECT CAST(date_trunc('month', date) AS DATE) AS k, sum(r) AS r, coalesce(sum(c), 0) AS c, sum(e) AS e FROM m GROUP BY 1)
SELECT k AS month_start, CAST(r AS DECIMAL(38,2)) AS revenue, CAST(c AS DECIMAL(38,2)) AS cogs,
       CAST(e AS DECIMAL(38,2)) AS expenses, CAST(r - c - e AS DECIMAL(38,2)) AS net_profit
FROM g
"""
