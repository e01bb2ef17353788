"""Field-by-field checks of untyped requests, and the typed rows that sound ones become.

Texts are trimmed first, except a movement's type, and blank ones count as null.  Each faulty field gets the first
problem that applies: ``missing``, ``bad_type``, ``not_whole``, ``not_number``, ``out_of_range``, ``bad_date`` or
``too_long``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.parsing import (MONEY_LIMIT, PLAIN_DECIMAL, WHOLE_NUMBER, blank_as_null, date_text, decimal_text,
                                        money_text, trimmed)
from tillbook.operators.ingest import _decimal_sql, _trim_sql
from tillbook.schema import INTAKE_TABLES, MAX_LENGTH, MOVEMENT_TYPES

#: What each text field of an intake has to hold.
FIELDS = {
    "movement_requests": {"product_id": "long", "type": "type", "quantity": "int", "note": "text", "date": "date"},
    "sale_requests": {"amount": "money", "payment_type": "text", "sale_type": "text", "date": "date", "product_id": "long",
                      "quantity": "int"},
    "expense_requests": {"category": "text", "description": "text", "amount": "money", "date": "date"},
    "product_changes": {"id": "long", "name": "text", "category": "text", "cost_price": "money", "selling_price": "money",
                        "low_stock_threshold": "int"},
}
#: Fields that may not be null.  An expense needs a description only if it has no category.
REQUIRED = {
    "movement_requests": ["product_id", "type", "quantity"],
    "sale_requests": ["amount"],
    "expense_requests": ["amount", "description"],
    "product_changes": ["name", "category", "cost_price", "selling_price"],
}
LONGEST = {"sale_requests": MAX_LENGTH["takings"], "product_changes": MAX_LENGTH["products"]}


def _problem(table: str, field: str, kind: str) -> Column:
    """The first problem of a field, or null."""
    text = F.col(field) if kind == "type" else blank_as_null(field)
    checks: list[tuple[Column, str]] = []
    if field in REQUIRED[table]:
        missing = text.isNull()
        if table == "expense_requests" and field == "description":
            missing = missing & blank_as_null("category").isNull()
        checks.append((missing, "missing"))
    if kind == "type":
        checks.append((~text.isin(*MOVEMENT_TYPES), "bad_type"))
    elif kind in ("int", "long"):
        checks += [(~text.rlike(WHOLE_NUMBER), "not_whole"), (text.isNotNull() & text.try_cast(kind).isNull(), "out_of_range")]
    elif kind == "money":
        # A number too long for the widest decimal has no value here, and is out of range all the more.
        fits = F.coalesce(F.abs(decimal_text(field)) < F.lit(MONEY_LIMIT), F.lit(False))
        checks += [(~text.rlike(PLAIN_DECIMAL), "not_number"), (text.isNotNull() & ~fits, "out_of_range")]
    elif kind == "date":
        checks.append((text.isNotNull() & date_text(field).isNull(), "bad_date"))
    elif field in LONGEST.get(table, {}):
        checks.append((F.length(text) > F.lit(LONGEST[table][field]), "too_long"))
    found = F.lit(None).cast("string")
    for failed, name in reversed(checks):
        found = F.when(failed, F.lit(name)).otherwise(found)
    return found


def with_problems(requests: DataFrame, table: str) -> DataFrame:
    """Add ``problems``: an array of (field, problem), empty for a sound request."""
    found = [F.struct(F.lit(field).alias("field"), _problem(table, field, kind).alias("problem"))
             for field, kind in FIELDS[table].items()]
    return requests.withColumn("problems", F.filter(F.array(*found), lambda p: p["problem"].isNotNull()))


def typed_requests(sound: DataFrame, table: str) -> DataFrame:
    """Sound requests with typed columns."""
    def value(field: str) -> Column:
        kind = FIELDS[table].get(field)
        if kind in ("int", "long"):
            return trimmed(field).try_cast(kind)
        parse = {"money": money_text, "date": date_text, "text": blank_as_null}.get(kind, F.col)
        return parse(field)

    return sound.select([value(c).alias(c) for c in INTAKE_TABLES[table].fieldNames()])


def _problem_sql(table: str, field: str, kind: str) -> str:
    x = field if kind == "type" else f"nullif({_trim_sql(field)}, '')"
    rules = []
    if field in REQUIRED[table]:
        other = f" AND nullif({_trim_sql('category')}, '') IS NULL" if (table, field) == ("expense_requests", "description") else ""
        rules.append(f"WHEN {x} IS NULL{other} THEN 'missing'")
    rules.append(f"WHEN {x} IS NULL THEN NULL")
    if kind == "type":
        rules.append(f"WHEN {x} NOT IN ('IN', 'OUT') THEN 'bad_type'")
    elif kind in ("int", "long"):
        width = {"int": "INTEGER", "long": "BIGINT"}[kind]
        rules.append(f"WHEN NOT regexp_full_match({x}, '[+-]?[0-9]+') THEN 'not_whole' "
                     f"WHEN TRY_CAST({x} AS {width}) IS NULL THEN 'out_of_range'")
    elif kind == "money":
        rules.append(f"WHEN NOT regexp_full_match({x}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN 'not_number' "
                     f"WHEN coalesce(abs({_decimal_sql(field)}) >= 100000000, true) THEN 'out_of_range'")
    elif kind == "date":
        rules.append(f"WHEN NOT regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') OR TRY_CAST({x} AS DATE) IS NULL "
                     "THEN 'bad_date'")
    elif field in LONGEST.get(table, {}):
        rules.append(f"WHEN length({x}) > {LONGEST[table][field]} THEN 'too_long'")
    return f"CASE {' '.join(rules)} END"


VALIDATE_REQUESTS_SQL = "SELECT * FROM (" + "\nUNION ALL\n".join(
    f"SELECT DISTINCT '{table}' AS table_name, seq, '{field}' AS field, {_problem_sql(table, field, kind)} AS problem FROM {table}"
    for table, fields in FIELDS.items() for field, kind in fields.items()) + ") s WHERE problem IS NOT NULL"
