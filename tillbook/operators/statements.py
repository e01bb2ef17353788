"""Printable Thai statements of the whole takings, expense and movement logs.

One ``select`` of formatting expressions per log; the statement is written as
UTF-8 CSV part files in parallel, never gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.formatting import baht, signed_quantity, thai_short_date
from tillbook.operators.feeds import movement_log, sales_log
from tillbook.vocabulary import NO_NOTE


def sales_statement(takings: DataFrame, products: DataFrame) -> DataFrame:
    """id, product_name, types, quantity_text, amount_text, date_text for every taking."""
    log = sales_log(takings, products)
    types = F.concat(F.coalesce("sale_type", F.lit("")), F.lit(" · "), F.coalesce("payment_type", F.lit("")))
    return log.select("id", "product_name", types.alias("types"),
                      F.concat(F.lit("จำนวน "), F.col("quantity").cast("string"), F.lit(" ชิ้น")).alias("quantity_text"),
                      baht("total_price").alias("amount_text"),
                      thai_short_date("date").alias("date_text"))


def expense_statement(expenses: DataFrame) -> DataFrame:
    """id, description, amount_text, date_text for every expense."""
    return expenses.select("id", "description", baht("amount").alias("amount_text"),
                           thai_short_date("date").alias("date_text"))


def movement_statement(inventory: DataFrame, products: DataFrame) -> DataFrame:
    """id, product_name, type, note_text, quantity_text, date_text for every movement of a known product."""
    log = movement_log(inventory, products)
    note = F.when(F.coalesce(F.col("note"), F.lit("")) == F.lit(""), F.lit(NO_NOTE)).otherwise(F.col("note"))
    return log.select("id", "product_name", "type", note.alias("note_text"),
                      signed_quantity("type", "quantity").alias("quantity_text"),
                      thai_short_date("date").alias("date_text"))


_THAI_DATE_SQL = """(CAST(day($d) AS VARCHAR) || ' ' ||
  ['ม.ค.','ก.พ.','มี.ค.','เม.ย.','พ.ค.','มิ.ย.','ก.ค.','ส.ค.','ก.ย.','ต.ค.','พ.ย.','ธ.ค.'][month($d)] || ' ' ||
  lpad(CAST((year($d) + 543) % 100 AS VARCHAR), 2, '0'))"""

_BAHT_SQL = """('฿' || regexp_replace(regexp_replace(format('{:,.2f}', $a), '0+$', ''), '\\.$', ''))"""

SALES_STATEMENT_SQL = """
SELECT t.id, coalesce(p.name, '-') AS product_name,
       coalesce(t.sale_type, '') || ' · ' || coalesce(t.payment_type, '') AS types,
       'จำนวน ' || CAST(t.quantity AS VARCHAR) || ' ชิ้น' AS quantity_text,
       """ + _BAHT_SQL.replace("$a", "t.total_price") + """ AS amount_text,
       """ + _THAI_DATE_SQL.replace("$d", "t.date") + """ AS date_text
FROM takings t LEFT JOIN products p ON t.product_id = p.id
"""

EXPENSE_STATEMENT_SQL = """
SELECT id, description, """ + _BAHT_SQL.replace("$a", "amount") + """ AS amount_text,
       """ + _THAI_DATE_SQL.replace("$d", "date") + """ AS date_text
FROM expenses
"""

MOVEMENT_STATEMENT_SQL = """
SELECT i.id, p.name AS product_name, i.type,
       CASE WHEN coalesce(i.note, '') = '' THEN '—' ELSE i.note END AS note_text,
       CASE WHEN i.type = 'IN' THEN '+' ELSE '-' END || CAST(i.quantity AS VARCHAR) AS quantity_text,
       """ + _THAI_DATE_SQL.replace("$d", "i.date") + """ AS date_text
FROM inventory i JOIN products p ON i.product_id = p.id
"""
