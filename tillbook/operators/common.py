"""Small building blocks shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.schema import MONEY_SUM


def money(c: Column | str) -> Column:
    """An exact money total as DECIMAL(38,2), 0 when absent."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col, F.lit(0)).cast(MONEY_SUM)


def count_of(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col, F.lit(0)).cast("bigint")


def product_costs(products: DataFrame) -> DataFrame:
    """``product_id, cost_price`` of every catalogue product."""
    return products.select(F.col("id").alias("product_id"), "cost_price")


def product_names(products: DataFrame, *extra: str) -> DataFrame:
    """``product_id, name`` (plus ``extra`` columns) of every catalogue product."""
    return products.select(F.col("id").alias("product_id"), "name", *extra)
