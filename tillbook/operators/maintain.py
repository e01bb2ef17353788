"""Catalogue edits, deletions and posting takings to the stock ledger.

Parquet tables have no UPDATE or DELETE: every operator returns the new
contents of the tables it changes, for the caller to write to a new location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.parsing import is_blank
from tillbook.operators.ingest import _blank_sql, _decimal_sql, _id_sql, _trim_sql, _truncated_int_sql, assign_ids
from tillbook.schema import PRODUCTS

_ATTRIBUTES = ["name", "category", "cost_price", "selling_price", "low_stock_threshold"]


def apply_product_changes(products: DataFrame, cleaned: DataFrame,
                          used_ids: DataFrame | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Apply parsed catalogue edits (see ``ingest.clean_product_changes``).

    Returns ``(catalogue, not_found, invalid)``: the new catalogue, the valid
    edits whose id names no product or is not a number (``seq, id``), and the
    invalid edits with reasons.  A valid edit with a blank id adds a product
    with a new id above the largest existing one (or the largest of
    ``used_ids``), increasing with ``seq``; one with an id replaces all five
    attributes, the highest ``seq`` winning.
    """
    invalid = cleaned.where(F.col("reason").isNotNull())
    valid = cleaned.where(F.col("reason").isNull())
    blank_id = is_blank("id_text")
    adds = valid.where(blank_id)
    edits = valid.where(~blank_id)
    known = products.select(F.col("id").alias("target"))
    matched = edits.join(known, "target", "left_semi")
    not_found = (edits.join(matched.select("seq"), "seq", "left_anti")
                      .select("seq", F.col("id_text").alias("id")))
    added = assign_ids(adds, products.select("id") if used_ids is None else used_ids, "seq", "id").select("id", *_ATTRIBUTES)
    return _as_catalogue(replace_products(products, matched).unionByName(added)), not_found, invalid


def replace_products(products: DataFrame, edits: DataFrame) -> DataFrame:
    """The catalogue with all attributes of edited products (``target``) replaced, the highest ``seq`` winning."""
    latest = edits.groupBy("target").agg(F.max_by(F.struct(*_ATTRIBUTES), F.col("seq")).alias("change"))
    replaced = products.join(latest, products["id"] == latest["target"], "left")
    return replaced.select("id", *[F.when(F.col("target").isNotNull(), F.col(f"change.{c}")).otherwise(F.col(c)).alias(c)
                                   for c in _ATTRIBUTES])


def _as_catalogue(rows: DataFrame) -> DataFrame:
    return rows.select([F.col(f.name).cast(f.dataType) for f in PRODUCTS.fields])


def catalogue_after(products: DataFrame, decisions: DataFrame) -> DataFrame:
    """The catalogue after decided edits: ``status`` added (with ``new_id``) or replaced (with ``product_id``).

    Repeated decisions of a ``seq`` count once, in whatever order they were made.
    """
    edits = decisions.where("status = 'replaced'").withColumn("target", F.col("product_id"))
    added = decisions.where("status = 'added'").dropDuplicates(["seq"]).select(F.col("new_id").alias("id"), *_ATTRIBUTES)
    return _as_catalogue(replace_products(products, edits).unionByName(added))


def delete_products(products: DataFrame, inventory: DataFrame, takings: DataFrame,
                    deletions: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Delete products with all their movements and takings.

    Returns ``(report, products, inventory, takings)``; the report has one row
    per distinct requested id with ``found`` and the rows removed from each
    table.  Ids that are not in the catalogue remove nothing, and takings
    without a product are never removed.
    """
    requested = deletions.select("product_id").distinct()
    found = products.select(F.col("id").alias("product_id"), F.lit(True).alias("found")).distinct()
    ids = requested.join(found, "product_id", "left_semi")
    moves = (inventory.join(ids, "product_id", "left_semi").groupBy("product_id")
                      .agg(F.count(F.lit(1)).alias("movements_removed")))
    sold = (takings.join(ids, "product_id", "left_semi").groupBy("product_id")
                   .agg(F.count(F.lit(1)).alias("takings_removed")))
    report = (requested.join(found, "product_id", "left").join(moves, "product_id", "left").join(sold, "product_id", "left")
                 .select("product_id", F.coalesce("found", F.lit(False)).alias("found"),
                         F.coalesce("movements_removed", F.lit(0)).cast("bigint").alias("movements_removed"),
                         F.coalesce("takings_removed", F.lit(0)).cast("bigint").alias("takings_removed")))
    doomed = ids.withColumnRenamed("product_id", "id")
    return (report,
            products.join(doomed, "id", "left_anti").select(products.columns),
            inventory.join(ids, "product_id", "left_anti").select(inventory.columns),
            takings.join(ids, "product_id", "left_anti").select(takings.columns))


def delete_expenses(expenses: DataFrame, deletions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Delete expenses by id: ``(report, expenses)``; the report says per distinct id whether a row was found."""
    ids = deletions.select(F.col("expense_id").alias("id")).distinct()
    found = expenses.select("id", F.lit(True).alias("found")).join(ids, "id", "left_semi")
    report = (ids.join(found, "id", "left")
                 .select(F.col("id").alias("expense_id"), F.coalesce("found", F.lit(False)).alias("found")))
    return report, expenses.join(ids, "id", "left_anti")


def sales_to_movements(takings: DataFrame) -> DataFrame:
    """One OUT movement per taking that names a product, whatever its quantity."""
    return (takings.where(F.col("product_id").isNotNull())
                   .select(F.col("id").alias("taking_id"), "product_id", F.lit("OUT").alias("type"),
                           "quantity", "date"))


def movements_for_ledger(movements: DataFrame, inventory: DataFrame, note: str = "") -> DataFrame:
    """Posted movements as inventory rows with new ids above the ledger's, in taking order."""
    numbered = assign_ids(movements, inventory.select("id"), "taking_id", "id")
    return numbered.select("id", "product_id", "type", "quantity", F.lit(note).alias("note"), "date")


DELETE_EXPENSES_SQL = """
SELECT d.expense_id, EXISTS (SELECT 1 FROM expenses e WHERE e.id = d.expense_id) AS found
FROM (SELECT DISTINCT expense_id FROM expense_deletions) d
"""

DELETE_PRODUCTS_SQL = """
SELECT d.product_id,
       EXISTS (SELECT 1 FROM products p WHERE p.id = d.product_id) AS found,
       (SELECT count(*) FROM inventory i JOIN products p ON p.id = i.product_id
        WHERE i.product_id = d.product_id) AS movements_removed,
       (SELECT count(*) FROM takings t JOIN products p ON p.id = t.product_id
        WHERE t.product_id = d.product_id) AS takings_removed
FROM (SELECT DISTINCT product_id FROM product_deletions) d
"""

POST_SALES_TO_STOCK_SQL = """
SELECT id AS taking_id, product_id, 'OUT' AS type, quantity, date FROM takings WHERE product_id IS NOT NULL
"""

PRODUCT_CHANGE_DECISIONS_SQL = f"""
WITH r AS (SELECT * FROM product_changes QUALIFY row_number() OVER (PARTITION BY seq ORDER BY received_at) = 1),
d AS (SELECT *, {_id_sql('id')} AS target,
             CASE WHEN {_blank_sql('name')} THEN 'invalid' WHEN {_blank_sql('id')} THEN 'added'
                  WHEN {_id_sql('id')} IN (SELECT p.id FROM products p) THEN 'replaced' ELSE 'not_found' END AS status
      FROM r)
SELECT seq, status, CASE WHEN status = 'replaced' THEN target END AS product_id,
       CASE WHEN status IN ('added', 'replaced') THEN {_trim_sql('name')} END AS name,
       CASE WHEN status IN ('added', 'replaced') THEN coalesce(category, 'เบเกอรี่') END AS category,
       CASE WHEN status IN ('added', 'replaced') THEN coalesce(TRY_CAST({_decimal_sql('cost_price')} AS DECIMAL(10,2)), 0) END AS cost_price,
       CASE WHEN status IN ('added', 'replaced') THEN coalesce(TRY_CAST({_decimal_sql('selling_price')} AS DECIMAL(10,2)), 0) END AS selling_price,
       CASE WHEN status IN ('added', 'replaced') THEN coalesce({_truncated_int_sql('low_stock_threshold')}, 10) END AS low_stock_threshold
FROM d
"""
