"""Builders of small hand-made tables for the edge-case tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tillbook.schema import EXPENSE_REQUESTS, EXPENSES, INVENTORY, MOVEMENT_REQUESTS, PRODUCT_CHANGES, PRODUCTS
from tillbook.schema import SALE_REQUESTS, TAKINGS

D = dt.date
RECEIVED = dt.datetime(2026, 6, 1, 8, 0, 0)


def money(x) -> Decimal:
    return Decimal(str(x)).quantize(Decimal("0.01"))


def products(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """rows: (id, name, category, cost, price, threshold)."""
    return spark.createDataFrame([(i, n, c, money(cp), money(sp), t) for i, n, c, cp, sp, t in rows], PRODUCTS)


def inventory(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """rows: (id, product_id, type, quantity, note, date)."""
    return spark.createDataFrame(rows, INVENTORY)


def takings(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """rows: (id, product_id, quantity, total, payment_type, sale_type, date)."""
    return spark.createDataFrame([(i, p, q, money(t), pt, st, d) for i, p, q, t, pt, st, d in rows], TAKINGS)


def expenses(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """rows: (id, description, amount, date)."""
    return spark.createDataFrame([(i, s, money(a), d) for i, s, a, d in rows], EXPENSES)


def movement_requests(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """rows: (seq, product_id, type, quantity, note, date) as text."""
    return spark.createDataFrame([(s, RECEIVED, *r) for s, *r in rows], MOVEMENT_REQUESTS)


def sale_requests(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """rows: (seq, amount, payment_type, sale_type, date, product_id, quantity) as text."""
    return spark.createDataFrame([(s, RECEIVED, *r) for s, *r in rows], SALE_REQUESTS)


def expense_requests(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """rows: (seq, category, description, amount, date) as text."""
    return spark.createDataFrame([(s, RECEIVED, *r) for s, *r in rows], EXPENSE_REQUESTS)


def product_changes(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """rows: (seq, id, name, category, cost_price, selling_price, low_stock_threshold) as text."""
    return spark.createDataFrame([(s, RECEIVED, *r) for s, *r in rows], PRODUCT_CHANGES)
