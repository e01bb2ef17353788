"""Declared schemas of the stored tables and of the raw intakes.

Stored tables carry typed columns.  Intakes are requests as received: every
field is text except the arrival order ``seq`` and the receipt time
``received_at`` (deletion intakes carry a typed target id).
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
#: Sums of money never lose scale: DECIMAL(38,2) is the widest exact type.
MONEY_SUM = T.DecimalType(38, 2)

PRODUCTS = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("name", T.StringType(), False),
    T.StructField("category", T.StringType(), False),
    T.StructField("cost_price", MONEY, False),
    T.StructField("selling_price", MONEY, False),
    T.StructField("low_stock_threshold", T.IntegerType(), False),
])

INVENTORY = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("product_id", T.LongType(), False),
    T.StructField("type", T.StringType(), False),
    T.StructField("quantity", T.IntegerType(), False),
    T.StructField("note", T.StringType(), True),
    T.StructField("date", T.DateType(), False),
])

TAKINGS = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("product_id", T.LongType(), True),
    T.StructField("quantity", T.IntegerType(), False),
    T.StructField("total_price", MONEY, False),
    T.StructField("payment_type", T.StringType(), True),
    T.StructField("sale_type", T.StringType(), True),
    T.StructField("date", T.DateType(), False),
])

EXPENSES = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("description", T.StringType(), False),
    T.StructField("amount", MONEY, False),
    T.StructField("date", T.DateType(), False),
])


def _intake(*text_fields: str, typed: tuple[tuple[str, T.DataType], ...] = ()) -> T.StructType:
    fields = [
        T.StructField("seq", T.LongType(), False),
        T.StructField("received_at", T.TimestampType(), False),
    ]
    fields += [T.StructField(name, T.StringType(), True) for name in text_fields]
    fields += [T.StructField(name, dtype, False) for name, dtype in typed]
    return T.StructType(fields)


MOVEMENT_REQUESTS = _intake("product_id", "type", "quantity", "note", "date")
SALE_REQUESTS = _intake("amount", "payment_type", "sale_type", "date", "product_id", "quantity")
EXPENSE_REQUESTS = _intake("category", "description", "amount", "date")
PRODUCT_CHANGES = _intake("id", "name", "category", "cost_price", "selling_price", "low_stock_threshold")
PRODUCT_DELETIONS = _intake(typed=(("product_id", T.LongType()),))
EXPENSE_DELETIONS = _intake(typed=(("expense_id", T.LongType()),))

STORED_TABLES = {
    "products": PRODUCTS,
    "inventory": INVENTORY,
    "takings": TAKINGS,
    "expenses": EXPENSES,
}

INTAKE_TABLES = {
    "movement_requests": MOVEMENT_REQUESTS,
    "sale_requests": SALE_REQUESTS,
    "expense_requests": EXPENSE_REQUESTS,
    "product_changes": PRODUCT_CHANGES,
    "product_deletions": PRODUCT_DELETIONS,
    "expense_deletions": EXPENSE_DELETIONS,
}

SCHEMAS = {**STORED_TABLES, **INTAKE_TABLES}

#: Columns that may hold NULL in each stored table; every other column is required.
NULLABLE = {
    "products": (),
    "inventory": ("note",),
    "takings": ("product_id", "payment_type", "sale_type"),
    "expenses": (),
}

#: Declared maximum character lengths (varchar limits) per stored table.
MAX_LENGTH = {
    "products": {"name": 255, "category": 100},
    "inventory": {"type": 10},
    "takings": {"payment_type": 50, "sale_type": 50},
    "expenses": {},
}

#: The two movement types the ledger accepts.
MOVEMENT_TYPES = ("IN", "OUT")
