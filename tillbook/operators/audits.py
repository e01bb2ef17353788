"""Data-quality audits of the ledger and the intakes."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.parsing import MONEY_LIMIT, reasons
from tillbook.functions.text import normalized_form
from tillbook.operators.common import money
from tillbook.operators.sequence import with_previous
from tillbook.schema import MAX_LENGTH, MOVEMENT_TYPES, NULLABLE, STORED_TABLES
from tillbook.session import ensure_importable


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def backdated_entries(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows whose date is earlier than that of the row with the next smaller id in the same table."""
    out = []
    for name, df in tables.items():
        prev = with_previous(df.select("id", "date"), "id", ["date"])
        out.append(prev.where(F.col("date") < F.col("prev.date"))
                       .select(F.lit(name).alias("table_name"), "id", "date",
                               F.col("prev.date").alias("prev_date"),
                               F.datediff(F.col("prev.date"), F.col("date")).cast("int").alias("lag_days")))
    return _union(out)


def future_dated_entries(tables: dict[str, DataFrame], as_of: dt.date) -> DataFrame:
    """Rows dated after ``as_of``, with how many days ahead they are."""
    return _union([df.where(F.col("date") > F.lit(as_of))
                     .select(F.lit(name).alias("table_name"), "id", "date",
                             F.datediff("date", F.lit(as_of)).cast("int").alias("days_ahead"))
                   for name, df in tables.items()])


_TAKING_FIELDS = ["product_id", "quantity", "total_price", "payment_type", "sale_type", "date"]


def duplicate_takings(takings: DataFrame) -> DataFrame:
    """Takings equal to the one entered just before them (NULLs equal), with that entry's id."""
    prev = with_previous(takings.select("id", *_TAKING_FIELDS), "id", _TAKING_FIELDS)
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"prev.{c}")) for c in _TAKING_FIELDS])
    return prev.where(F.col("prev").isNotNull() & same).select("id", F.col("prev.id").alias("previous_id"))


def product_name_duplicates(products: DataFrame) -> DataFrame:
    """Normalised names shared by two or more products, with their ids and raw variants.

    Ids are gathered by raw name first, so normalisation runs once per distinct name, not once per product.
    """
    ensure_importable(products.sparkSession)
    by_name = products.where(F.col("name").isNotNull()).groupBy("name").agg(F.collect_list("id").alias("same"))
    tagged = by_name.withColumn("normalized_name", normalized_form("name"))
    return (tagged.groupBy("normalized_name")
                  .agg(F.sum(F.size("same")).alias("products"),
                       F.array_sort(F.flatten(F.collect_list("same"))).alias("ids"),
                       F.array_sort(F.collect_set("name")).alias("variants"))
                  .where(F.col("products") >= 2))


def expense_label_variants(expenses: DataFrame) -> DataFrame:
    """Normalised descriptions covering two or more distinct raw descriptions."""
    ensure_importable(expenses.sparkSession)
    by_label = expenses.groupBy("description").agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount"))
    tagged = by_label.withColumn("normalized_label", normalized_form("description"))
    return (tagged.groupBy("normalized_label")
                  .agg(F.array_sort(F.collect_list("description")).alias("variants"),
                       F.sum("n").alias("expenses"),
                       money(F.sum("amount")).alias("amount"))
                  .where(F.size("variants") >= 2))


def ledger_integrity_check(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (table_name, id, rule) violated by the stored tables.

    Rules: duplicate_id, missing_value, bad_type, unknown_product, too_long.
    Rows of unknown products are found by an anti join with the catalogue, the
    small side, so they need no shuffle while it can be broadcast.
    """
    products = tables["products"]
    known = products.select(F.col("id").alias("product_id"))
    out = []
    for name, df in tables.items():
        tag = F.lit(name).alias("table_name")
        out.append(df.where(F.col("id").isNotNull()).groupBy("id").count().where(F.col("count") > 1)
                     .select(tag, "id", F.lit("duplicate_id").alias("rule")))
        required = [c for c in STORED_TABLES[name].fieldNames() if c not in NULLABLE[name]]
        missing = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in required])
        out.append(df.where(missing).select(tag, "id", F.lit("missing_value").alias("rule")))
        lengths = [F.length(c) > F.lit(limit) for c, limit in MAX_LENGTH[name].items()]
        if lengths:
            out.append(df.where(reduce(lambda a, b: a | b, lengths))
                         .select(tag, "id", F.lit("too_long").alias("rule")))
        if name == "inventory":
            out.append(df.where(~F.col("type").isin(*MOVEMENT_TYPES))
                         .select(tag, "id", F.lit("bad_type").alias("rule")))
        if name in ("inventory", "takings"):
            out.append(df.where(F.col("product_id").isNotNull()).join(known, "product_id", "left_anti")
                         .select(tag, "id", F.lit("unknown_product").alias("rule")))
    return _union(out).distinct()


def intake_replay_report(intakes: dict[str, DataFrame]) -> DataFrame:
    """Per intake table, the seq values delivered on more than one row, with their copy counts."""
    return _union([df.groupBy("seq").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
                     .select(F.lit(name).alias("table_name"), "seq", "copies")
                   for name, df in intakes.items()])


#: Lag of one table's rows by id; ``$table`` names the table.
BACKDATED_ONE_TABLE_SQL = """
SELECT '$table' AS table_name, id, date, prev_date, CAST(prev_date - date AS INTEGER) AS lag_days
FROM (SELECT id, date, lag(date) OVER (ORDER BY id) AS prev_date FROM $table) s
WHERE date < prev_date
"""

BACKDATED_ENTRIES_SQL = "\nUNION ALL\n".join(
    BACKDATED_ONE_TABLE_SQL.replace("$table", t) for t in ("inventory", "takings", "expenses"))

FUTURE_DATED_ENTRIES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, id, date, CAST(date - DATE '$as_of' AS INTEGER) AS days_ahead "
    f"FROM {t} WHERE date > DATE '$as_of'" for t in ("inventory", "takings", "expenses"))

DUPLICATE_TAKINGS_SQL = """
SELECT id, previous_id FROM (
  SELECT id, lag(id) OVER w AS previous_id,
         product_id IS NOT DISTINCT FROM lag(product_id) OVER w
         AND quantity IS NOT DISTINCT FROM lag(quantity) OVER w
         AND total_price IS NOT DISTINCT FROM lag(total_price) OVER w
         AND payment_type IS NOT DISTINCT FROM lag(payment_type) OVER w
         AND sale_type IS NOT DISTINCT FROM lag(sale_type) OVER w
         AND date IS NOT DISTINCT FROM lag(date) OVER w AS same
  FROM takings WINDOW w AS (ORDER BY id)) s
WHERE previous_id IS NOT NULL AND same
"""

_NORMALIZED_SQL = "lower(regexp_replace(regexp_replace(nfc_normalize($c), '^[ \\t\\n\\v\\f\\r]+|[ \\t\\n\\v\\f\\r]+$', '', 'g'), '[ \\t\\n\\v\\f\\r]+', ' ', 'g'))"

PRODUCT_NAME_DUPLICATES_SQL = """
SELECT """ + _NORMALIZED_SQL.replace("$c", "name") + """ AS normalized_name, count(*) AS products,
       list_sort(list(id)) AS ids, list_sort(list(DISTINCT name)) AS variants
FROM products GROUP BY 1 HAVING count(*) >= 2
"""

EXPENSE_LABEL_VARIANTS_SQL = """
SELECT """ + _NORMALIZED_SQL.replace("$c", "description") + """ AS normalized_label,
       list_sort(list(DISTINCT description)) AS variants, count(*) AS expenses,
       CAST(sum(amount) AS DECIMAL(38,2)) AS amount
FROM expenses GROUP BY 1 HAVING count(DISTINCT description) >= 2
"""

INTAKE_REPLAY_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, seq, count(*) AS copies FROM {t} GROUP BY seq HAVING count(*) > 1"
    for t in ("movement_requests", "sale_requests", "expense_requests", "product_changes",
              "product_deletions", "expense_deletions"))

LEDGER_INTEGRITY_CHECK_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'products' AS table_name, id, 'duplicate_id' AS rule FROM products WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT 'inventory', id, 'duplicate_id' FROM inventory WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT 'takings', id, 'duplicate_id' FROM takings WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT 'expenses', id, 'duplicate_id' FROM expenses WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT 'products', id, 'missing_value' FROM products
    WHERE id IS NULL OR name IS NULL OR category IS NULL OR cost_price IS NULL OR selling_price IS NULL OR low_stock_threshold IS NULL
  UNION ALL SELECT 'inventory', id, 'missing_value' FROM inventory
    WHERE id IS NULL OR product_id IS NULL OR type IS NULL OR quantity IS NULL OR date IS NULL
  UNION ALL SELECT 'takings', id, 'missing_value' FROM takings
    WHERE id IS NULL OR quantity IS NULL OR total_price IS NULL OR date IS NULL
  UNION ALL SELECT 'expenses', id, 'missing_value' FROM expenses
    WHERE id IS NULL OR description IS NULL OR amount IS NULL OR date IS NULL
  UNION ALL SELECT 'inventory', id, 'bad_type' FROM inventory WHERE type NOT IN ('IN', 'OUT')
  UNION ALL SELECT 'inventory', id, 'unknown_product' FROM inventory
    WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM products WHERE id IS NOT NULL)
  UNION ALL SELECT 'takings', id, 'unknown_product' FROM takings
    WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM products WHERE id IS NOT NULL)
  UNION ALL SELECT 'products', id, 'too_long' FROM products WHERE length(name) > 255 OR length(category) > 100
  UNION ALL SELECT 'inventory', id, 'too_long' FROM inventory WHERE length(type) > 10
  UNION ALL SELECT 'takings', id, 'too_long' FROM takings WHERE length(payment_type) > 50 OR length(sale_type) > 50
) v
"""


def validate_rows(rows: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """Split rows meant for a stored table into ``(ok, rejected)``; rejected rows carry ``reason``.

    Checks: required columns present, movement type IN or OUT, declared string
    lengths, money within DECIMAL(10,2), and ids not repeated within ``rows``.
    Repeated ids are found by an aggregate, then joined back as a small set.
    """
    schema = STORED_TABLES[table]
    required = [c for c in schema.fieldNames() if c not in NULLABLE[table]]
    checks = [(F.col(c).isNull(), f"{c} is missing") for c in required]
    if table == "inventory":
        checks.append((~F.col("type").isin(*MOVEMENT_TYPES), "type is not IN or OUT"))
    checks += [(F.length(c) > F.lit(limit), f"{c} is longer than {limit} characters")
               for c, limit in MAX_LENGTH[table].items()]
    money_columns = [f.name for f in schema.fields if f.dataType.simpleString() == "decimal(10,2)"]
    checks += [(F.abs(F.col(c)) >= F.lit(MONEY_LIMIT), f"{c} is out of range") for c in money_columns]
    repeated = (rows.where(F.col("id").isNotNull()).groupBy("id").count().where(F.col("count") > 1)
                    .select("id", F.lit(True).alias("_repeated")))
    tagged = rows.join(repeated, "id", "left")
    checks.append((F.coalesce(F.col("_repeated"), F.lit(False)), "id is repeated"))
    judged = tagged.withColumn("reason", reasons(*checks)).drop("_repeated")
    columns = rows.columns
    return (judged.where(F.col("reason").isNull()).select(*columns),
            judged.where(F.col("reason").isNotNull()).select(*columns, "reason"))
