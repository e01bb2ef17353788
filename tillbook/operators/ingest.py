"""Cleaning and validating raw requests into ledger rows.

Every request is decided, never dropped: it is either accepted with typed
values or rejected with its reasons.  Replayed copies (rows sharing ``seq``)
count once.  Parsing uses NULL-returning expressions, so bad text can never
fail the job; parsed columns are NULL exactly where parsing failed, and
``reason`` is NULL exactly when a request is accepted.

New rows get ids above the largest existing id, increasing with ``seq``,
numbered without a single-partition window (:func:`assign_ids`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.parsing import (MONEY_LIMIT, blank_as_null, date_or_today, decimal_text, id_text, is_blank,
                                        reasons, trimmed, truncated_int_text, whole_number_text)
from tillbook.operators.guard import guard_withdrawals
from tillbook.operators.sequence import with_row_numbers
from tillbook.operators.stock import current_stock
from tillbook.schema import MOVEMENT_TYPES
from tillbook.vocabulary import (DEFAULT_CATEGORY, DEFAULT_LOW_STOCK_THRESHOLD, DEFAULT_PAYMENT_TYPE,
                                 DEFAULT_SALE_TYPE)

ACCEPTED = "accepted"
REJECTED = "rejected"


def distinct_requests(intake: DataFrame) -> DataFrame:
    """One row per ``seq``: replayed copies are exact, so any one of them stands for all."""
    return intake.dropDuplicates(["seq"])


def _known_product(parsed_id: Column, products: DataFrame, requests: DataFrame, alias: str) -> DataFrame:
    """Add boolean ``alias``: the parsed product id names a catalogue product."""
    known = products.select(F.col("id").alias("_known_id")).distinct().withColumn(alias, F.lit(True))
    return (requests.join(known, parsed_id == F.col("_known_id"), "left")
                    .withColumn(alias, F.coalesce(F.col(alias), F.lit(False))).drop("_known_id"))


def _status(reason: str = "reason") -> Column:
    return F.when(F.col(reason).isNull(), F.lit(ACCEPTED)).otherwise(F.lit(REJECTED))


def _money_checks(raw: str, label: str) -> tuple[Column, list[tuple[Column, str]]]:
    """Parsed money (NULL when not a plain number or out of range) and its failed-check messages."""
    d = decimal_text(raw, 2)
    out_of_range = d.isNotNull() & (F.abs(d) >= F.lit(MONEY_LIMIT))
    value = F.when(~out_of_range, d.cast("decimal(10,2)"))
    checks = [
        (F.col(raw).isNull() | is_blank(raw), f"{label} is missing"),
        (~is_blank(raw) & d.isNull(), f"{label} is not a plain decimal number"),
        (out_of_range, f"{label} is out of range"),
        (d == F.lit(0), f"{label} is zero"),
    ]
    return value, checks


def clean_movements(requests: DataFrame, products: DataFrame, today: dt.date) -> DataFrame:
    """Parse movement requests: ``seq, received_at, product_id, type, quantity, note, date, reason``.

    Passing requests still need the stock guard (:func:`decide_movements`).
    """
    pid = id_text("product_id")
    with_known = _known_product(F.col("_pid"), products, requests.withColumn("_pid", pid), "_known")
    qty = truncated_int_text("quantity")
    date = date_or_today("date", today)
    type_ok = F.coalesce(F.col("type").isin(*MOVEMENT_TYPES), F.lit(False))
    why = reasons(
        (F.col("_pid").isNull(), "product_id is not a number"),
        (F.col("_pid").isNotNull() & ~F.col("_known"), "unknown product"),
        (~type_ok, "type is not IN or OUT"),
        (qty.isNull(), "quantity is not a number"),
        (qty < F.lit(1), "quantity is below 1"),
        (date.isNull(), "date is not a valid yyyy-MM-dd date"),
    )
    note = F.when(F.col("note").isNull(), F.lit("")).otherwise(trimmed("note"))
    return with_known.select(
        "seq", "received_at", F.col("_pid").alias("product_id"),
        F.when(type_ok, F.col("type")).alias("type"), qty.alias("quantity"),
        note.alias("note"), date.alias("date"), why.alias("reason"))


def decide_movements(cleaned: DataFrame, inventory: DataFrame) -> DataFrame:
    """Apply the no-overdraw rule in ``seq`` order to the requests that passed cleaning.

    Each product starts from its balance over all stored movements.
    """
    return decide_from_balances(cleaned, current_stock(inventory).withColumnRenamed("current_stock", "balance"))


def decide_from_balances(cleaned: DataFrame, opening: DataFrame, order: str = "seq") -> DataFrame:
    """Apply the no-overdraw rule from the balances in ``opening`` (``product_id, balance``; 0 for other products).

    Adds ``status``, ``available`` (balance a refused OUT saw) and ``balance_after``.
    Requests that failed cleaning pass through the same single pass undecided.
    """
    decided = guard_withdrawals(cleaned, opening, order=order, eligible=F.col("reason").isNull())
    refused = decided.withColumn("_refused", F.col("reason").isNull() & ~F.coalesce(F.col("accepted"), F.lit(True)))
    return (refused.withColumn("reason", F.when(F.col("_refused"), F.lit("insufficient stock"))
                                          .otherwise(F.col("reason")))
                   .withColumn("status", _status())
                   .withColumn("available", F.when(F.col("_refused"), F.col("available")))
                   .withColumn("balance_after", F.when(F.col("status") == F.lit(ACCEPTED), F.col("balance_after")))
                   .drop("_refused", "accepted"))


def clean_sales(requests: DataFrame, products: DataFrame, today: dt.date) -> DataFrame:
    """Parse takings requests: ``seq, received_at, product_id, quantity, total_price, payment_type, sale_type, date, reason``."""
    pid = id_text("product_id")
    with_known = _known_product(F.col("_pid"), products, requests.withColumn("_pid", pid), "_known")
    amount, money_checks = _money_checks("amount", "amount")
    qty = F.when(F.col("quantity").isNull(), F.lit(1)).otherwise(whole_number_text("quantity"))
    date = date_or_today("date", today)
    named = F.col("product_id").isNotNull()
    why = reasons(
        *money_checks,
        (named & F.col("_pid").isNull(), "product_id is not a number"),
        (named & F.col("_pid").isNotNull() & ~F.col("_known"), "unknown product"),
        (qty.isNull(), "quantity is not a whole number"),
        (date.isNull(), "date is not a valid yyyy-MM-dd date"),
    )
    return with_known.select(
        "seq", "received_at", F.col("_pid").alias("product_id"), qty.alias("quantity"),
        amount.alias("total_price"),
        F.coalesce("payment_type", F.lit(DEFAULT_PAYMENT_TYPE)).alias("payment_type"),
        F.coalesce("sale_type", F.lit(DEFAULT_SALE_TYPE)).alias("sale_type"),
        date.alias("date"), why.alias("reason"))


def clean_expenses(requests: DataFrame, today: dt.date) -> DataFrame:
    """Parse expense requests: ``seq, received_at, description, amount, date, reason``.

    The description is the trimmed free text, or the category when the text is blank.
    """
    text = blank_as_null("description")
    category = F.when(~is_blank("category"), F.col("category"))
    description = F.coalesce(text, category)
    amount, money_checks = _money_checks("amount", "amount")
    date = date_or_today("date", today)
    why = reasons(
        (description.isNull(), "no description or category"),
        *money_checks,
        (date.isNull(), "date is not a valid yyyy-MM-dd date"),
    )
    return requests.select("seq", "received_at", description.alias("description"), amount.alias("amount"),
                           date.alias("date"), why.alias("reason"))


def clean_product_changes(changes: DataFrame) -> DataFrame:
    """Parse catalogue edits: ``seq, received_at, target, id_text, name, category, cost_price, selling_price, low_stock_threshold, reason``.

    ``target`` is the parsed product id, NULL for an addition (blank id).
    Prices that do not parse become 0; a missing, blank or unparsable
    threshold becomes the default; a blank name makes the change invalid.
    """
    def price(c: str) -> Column:
        return F.coalesce(decimal_text(c, 2).try_cast("decimal(10,2)"), F.lit(0).cast("decimal(10,2)"))

    threshold = F.coalesce(truncated_int_text("low_stock_threshold"), F.lit(DEFAULT_LOW_STOCK_THRESHOLD))
    return changes.select(
        "seq", "received_at", F.col("id").alias("id_text"),
        F.when(~is_blank("id"), id_text("id")).alias("target"),
        blank_as_null("name").alias("name"),
        F.coalesce("category", F.lit(DEFAULT_CATEGORY)).alias("category"),
        price("cost_price").alias("cost_price"), price("selling_price").alias("selling_price"),
        threshold.cast("int").alias("low_stock_threshold"),
        reasons((is_blank("name"), "name is blank")).alias("reason"))


def assign_ids(rows: DataFrame, existing_ids: DataFrame, order: str = "seq", alias: str = "new_id") -> DataFrame:
    """Number ``rows`` in ``order`` from one above the largest id in ``existing_ids`` (column ``id``).

    The high-water mark is a single number read by one aggregate job.
    """
    high = existing_ids.agg(F.coalesce(F.max("id"), F.lit(0)).alias("high")).first()["high"]
    return with_row_numbers(rows, order, alias, start=int(high) + 1)


def with_new_ids(decided: DataFrame, existing_ids: DataFrame, order: str = "seq") -> DataFrame:
    """Give accepted rows new ids (above ``existing_ids``, increasing with ``order``); others get NULL."""
    accepted = decided.where(F.col("status") == F.lit(ACCEPTED)).select(order)
    ids = assign_ids(accepted, existing_ids, order)
    return decided.join(ids, order, "left")



# --- reference SQL (DuckDB) for the intake decisions -------------------------
# Snippets mirroring the parsers above.  The statements are ``string.Template`` texts:
# ``$today`` is the date blank request dates take, and ``$$`` stands for a literal dollar sign.

def _trim_sql(x: str) -> str:
    return f"trim({x}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"


def _blank_sql(x: str) -> str:
    return f"coalesce({_trim_sql(x)} = '', true)"


def _decimal_sql(x: str) -> str:
    t = _trim_sql(x)
    return (f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
            f"THEN round(TRY_CAST({t} AS DECIMAL(38,10)), 2) END)")


def _truncated_int_sql(x: str) -> str:
    t = _trim_sql(x)
    return (f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
            f"THEN TRY_CAST(trunc(TRY_CAST({t} AS DECIMAL(38,10))) AS INTEGER) END)")


def _id_sql(x: str) -> str:
    t = _trim_sql(x)
    return f"(CASE WHEN regexp_full_match({t}, '[0-9]+') THEN TRY_CAST({t} AS BIGINT) END)"


def _date_sql(x: str) -> str:
    t = _trim_sql(x)
    return (f"(CASE WHEN {_blank_sql(x)} THEN DATE '$today' "
            f"WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({t} AS DATE) END)")


def _money_reasons_sql(x: str, d: str) -> str:
    return (f"CASE WHEN {_blank_sql(x)} THEN 'amount is missing' END, "
            f"CASE WHEN NOT {_blank_sql(x)} AND {d} IS NULL THEN 'amount is not a plain decimal number' END, "
            f"CASE WHEN {d} IS NOT NULL AND abs({d}) >= 100000000 THEN 'amount is out of range' END, "
            f"CASE WHEN {d} = 0 THEN 'amount is zero' END")


INGEST_SALES_SQL = f"""
WITH r AS (SELECT * FROM sale_requests QUALIFY row_number() OVER (PARTITION BY seq ORDER BY received_at) = 1),
p AS (SELECT r.*, {_decimal_sql('amount')} AS d, {_id_sql('product_id')} AS pid,
             CASE WHEN quantity IS NULL THEN 1
                  WHEN regexp_full_match({_trim_sql('quantity')}, '[+-]?[0-9]+') THEN TRY_CAST({_trim_sql('quantity')} AS INTEGER) END AS qty,
             {_date_sql('date')} AS day
      FROM r),
c AS (SELECT seq, pid AS product_id, qty AS quantity,
             CASE WHEN d IS NOT NULL AND abs(d) < 100000000 THEN CAST(d AS DECIMAL(10,2)) END AS total_price,
             coalesce(payment_type, 'เงินสด') AS payment_type, coalesce(sale_type, 'ทั่วไป') AS sale_type, day AS date,
             nullif(concat_ws('; ', {_money_reasons_sql('amount', 'd')},
                    CASE WHEN p.product_id IS NOT NULL AND pid IS NULL THEN 'product_id is not a number' END,
                    CASE WHEN p.product_id IS NOT NULL AND pid IS NOT NULL AND pid NOT IN (SELECT id FROM products) THEN 'unknown product' END,
                    CASE WHEN qty IS NULL THEN 'quantity is not a whole number' END,
                    CASE WHEN day IS NULL THEN 'date is not a valid yyyy-MM-dd date' END), '') AS reason
      FROM p)
SELECT seq, CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status, reason,
       CASE WHEN reason IS NULL THEN (SELECT max(id) FROM takings)
            + row_number() OVER (PARTITION BY reason IS NULL ORDER BY seq) END AS new_id,
       product_id, quantity, total_price, payment_type, sale_type, date
FROM c
"""

INGEST_EXPENSES_SQL = f"""
WITH r AS (SELECT * FROM expense_requests QUALIFY row_number() OVER (PARTITION BY seq ORDER BY received_at) = 1),
p AS (SELECT r.*, {_decimal_sql('amount')} AS d,
             coalesce(nullif({_trim_sql('description')}, ''), CASE WHEN NOT {_blank_sql('category')} THEN category END) AS text,
             {_date_sql('date')} AS day
      FROM r),
c AS (SELECT seq, text AS description,
             CASE WHEN d IS NOT NULL AND abs(d) < 100000000 THEN CAST(d AS DECIMAL(10,2)) END AS amount, day AS date,
             nullif(concat_ws('; ', CASE WHEN text IS NULL THEN 'no description or category' END,
                    {_money_reasons_sql('amount', 'd')},
                    CASE WHEN day IS NULL THEN 'date is not a valid yyyy-MM-dd date' END), '') AS reason
      FROM p)
SELECT seq, CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status, reason,
       CASE WHEN reason IS NULL THEN (SELECT max(id) FROM expenses)
            + row_number() OVER (PARTITION BY reason IS NULL ORDER BY seq) END AS new_id,
       description, amount, date
FROM c
"""

#: Cleaning, then a recursive per-product replay in seq order from each product's stored balance.
INGEST_MOVEMENTS_SQL = f"""
WITH RECURSIVE r AS (SELECT * FROM movement_requests QUALIFY row_number() OVER (PARTITION BY seq ORDER BY received_at) = 1),
p AS (SELECT r.*, {_id_sql('product_id')} AS pid, {_truncated_int_sql('quantity')} AS qty, {_date_sql('date')} AS day,
             coalesce(type IN ('IN', 'OUT'), false) AS type_ok
      FROM r),
c AS (SELECT seq, pid AS product_id, CASE WHEN type_ok THEN type END AS type, qty AS quantity,
             CASE WHEN note IS NULL THEN '' ELSE {_trim_sql('note')} END AS note, day AS date,
             nullif(concat_ws('; ',
                    CASE WHEN pid IS NULL THEN 'product_id is not a number' END,
                    CASE WHEN pid IS NOT NULL AND pid NOT IN (SELECT id FROM products) THEN 'unknown product' END,
                    CASE WHEN NOT type_ok THEN 'type is not IN or OUT' END,
                    CASE WHEN qty IS NULL THEN 'quantity is not a number' END,
                    CASE WHEN qty < 1 THEN 'quantity is below 1' END,
                    CASE WHEN day IS NULL THEN 'date is not a valid yyyy-MM-dd date' END), '') AS reason
      FROM p),
ok AS (SELECT seq, product_id, type, quantity, row_number() OVER (PARTITION BY product_id ORDER BY seq) AS n
       FROM c WHERE reason IS NULL),
opening AS (SELECT product_id, sum(CASE WHEN type = 'IN' THEN quantity WHEN type = 'OUT' THEN -quantity ELSE 0 END) AS balance
            FROM inventory GROUP BY 1),
g(product_id, n, balance, seq, refused, available) AS (
  SELECT DISTINCT ok.product_id, CAST(0 AS BIGINT), CAST(coalesce(opening.balance, 0) AS BIGINT), CAST(NULL AS BIGINT),
         false, CAST(NULL AS BIGINT)
  FROM ok LEFT JOIN opening ON opening.product_id = ok.product_id
  UNION ALL
  SELECT g.product_id, g.n + 1,
         CASE WHEN ok.type = 'IN' THEN g.balance + ok.quantity
              WHEN ok.quantity <= g.balance THEN g.balance - ok.quantity ELSE g.balance END,
         ok.seq, ok.type = 'OUT' AND ok.quantity > g.balance, g.balance
  FROM g JOIN ok ON ok.product_id = g.product_id AND ok.n = g.n + 1),
d AS (SELECT c.*, coalesce(c.reason, CASE WHEN g.refused THEN 'insufficient stock' END) AS why,
             CASE WHEN g.refused THEN g.available END AS avail
      FROM c LEFT JOIN g ON g.seq = c.seq)
SELECT seq, CASE WHEN why IS NULL THEN 'accepted' ELSE 'rejected' END AS status, why AS reason,
       CASE WHEN why IS NULL THEN (SELECT max(id) FROM inventory)
            + row_number() OVER (PARTITION BY why IS NULL ORDER BY seq) END AS new_id,
       product_id, type, quantity, note, date, avail AS available
FROM d
"""

UPSERT_PRODUCTS_SQL = f"""
WITH r AS (SELECT * FROM product_changes QUALIFY row_number() OVER (PARTITION BY seq ORDER BY received_at) = 1),
c AS (SELECT seq, id AS id_text, CASE WHEN NOT {_blank_sql('id')} THEN {_id_sql('id')} END AS target,
             nullif({_trim_sql('name')}, '') AS name, coalesce(category, 'เบเกอรี่') AS category,
             coalesce(TRY_CAST({_decimal_sql('cost_price')} AS DECIMAL(10,2)), 0) AS cost_price,
             coalesce(TRY_CAST({_decimal_sql('selling_price')} AS DECIMAL(10,2)), 0) AS selling_price,
             coalesce({_truncated_int_sql('low_stock_threshold')}, 10) AS low_stock_threshold
      FROM r WHERE NOT {_blank_sql('name')}),
w AS (SELECT * FROM c WHERE NOT {_blank_sql('id_text')} AND target IN (SELECT id FROM products)
      QUALIFY row_number() OVER (PARTITION BY target ORDER BY seq DESC) = 1),
a AS (SELECT * FROM c WHERE {_blank_sql('id_text')})
SELECT p.id,
       CASE WHEN w.target IS NULL THEN p.name ELSE w.name END AS name,
       CASE WHEN w.target IS NULL THEN p.category ELSE w.category END AS category,
       CASE WHEN w.target IS NULL THEN p.cost_price ELSE w.cost_price END AS cost_price,
       CASE WHEN w.target IS NULL THEN p.selling_price ELSE w.selling_price END AS selling_price,
       CASE WHEN w.target IS NULL THEN p.low_stock_threshold ELSE w.low_stock_threshold END AS low_stock_threshold
FROM products p LEFT JOIN w ON w.target = p.id
UNION ALL
SELECT (SELECT max(id) FROM products) + row_number() OVER (ORDER BY seq), name, category, cost_price, selling_price,
       low_stock_threshold
FROM a
"""


def check_references(rows: DataFrame, products: DataFrame, nullable: bool = False) -> tuple[DataFrame, DataFrame]:
    """Split rows into those naming an existing product and orphans.

    A NULL ``product_id`` is an orphan unless ``nullable`` (amount-only takings).
    The catalogue is the small side of both joins, so rows need no shuffle while it can be broadcast.
    """
    known = products.select(F.col("id").alias("product_id"))
    named = rows.where(F.col("product_id").isNotNull())
    ok = named.join(known, "product_id", "left_semi")
    orphans = named.join(known, "product_id", "left_anti")
    unnamed = rows.where(F.col("product_id").isNull())
    if nullable:
        ok = ok.unionByName(unnamed)
    else:
        orphans = orphans.unionByName(unnamed)
    return ok, orphans
