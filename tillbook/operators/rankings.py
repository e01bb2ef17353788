"""Units sold per product name and the best seller.

Products are ranked by *units*, not revenue, and grouped by their exact name,
so different products sharing a name merge while names differing in case,
spacing or Unicode form stay apart.  Ties go to the smallest name in binary
order.

The best seller of a group is ``min(struct(-units, name))``: one aggregate
with a map-side partial step over rows already reduced to one per (period,
name), instead of a window that would gather each period's names into one
task.  (Spark runs it sort-based, because the buffer holds a string.)
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.periods import Period, in_period, period_start
from tillbook.operators.common import product_names
from tillbook.vocabulary import NO_PRODUCT


def units_by_name(takings: DataFrame, products: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """``keys..., name, units`` over takings whose product exists."""
    keys = keys or []
    per_product = (takings.where(F.col("product_id").isNotNull())
                          .groupBy(*keys, "product_id").agg(F.sum("quantity").alias("units")))
    named = per_product.join(product_names(products), "product_id", "inner")
    return named.groupBy(*keys, "name").agg(F.sum("units").cast("bigint").alias("units"))


def _best(by_name: DataFrame, keys: list[str]) -> DataFrame:
    best = F.min(F.struct((-F.col("units")).alias("neg_units"), F.col("name").alias("name"))).alias("best")
    return (by_name.groupBy(*keys).agg(best)
                   .select(*keys, F.col("best.name").alias("name"), (-F.col("best.neg_units")).alias("units")))


def units_by_product(takings: DataFrame, products: DataFrame, period: Period) -> DataFrame:
    """Units per exact product name within one period."""
    return units_by_name(takings.where(in_period("date", period)), products)


def best_seller(takings: DataFrame, products: DataFrame, period: Period) -> DataFrame:
    """Exactly one row ``name, units``: the period's best seller, or ('-', 0) when nothing counts."""
    best = _best(units_by_product(takings, products, period), [])
    return best.select(F.coalesce("name", F.lit(NO_PRODUCT)).alias("name"),
                       F.coalesce("units", F.lit(0)).cast("bigint").alias("units"))


def best_seller_by_period(takings: DataFrame, products: DataFrame, grain: str, key_name: str = "period_start") -> DataFrame:
    """``key_name, name, units``: the best seller of every period with a taking of a known product."""
    dated = takings.withColumn(key_name, period_start("date", grain))
    return _best(units_by_name(dated, products, [key_name]), [key_name])


UNITS_BY_PRODUCT_SQL = """
SELECT p.name, CAST(sum(t.quantity) AS BIGINT) AS units
FROM takings t JOIN products p ON t.product_id = p.id
WHERE t.date >= DATE '$start' AND t.date < DATE '$end'
GROUP BY p.name
"""

BEST_SELLER_SQL = """
WITH u AS (""" + UNITS_BY_PRODUCT_SQL + """),
     b AS (SELECT name, units FROM u ORDER BY units DESC, name LIMIT 1)
SELECT coalesce(b.name, '-') AS name, CAST(coalesce(b.units, 0) AS BIGINT) AS units
FROM (SELECT 1) one LEFT JOIN b ON true
"""

BEST_SELLER_BY_DAY_SQL = """
WITH u AS (SELECT t.date AS day, p.name, sum(t.quantity) AS units
           FROM takings t JOIN products p ON t.product_id = p.id GROUP BY 1, 2)
SELECT day, name, CAST(units AS BIGINT) AS units FROM u
QUALIFY row_number() OVER (PARTITION BY day ORDER BY units DESC, name) = 1
"""

BEST_SELLER_BY_MONTH_SQL = """
WITH u AS (SELECT CAST(date_trunc('month', t.date) AS DATE) AS month_start, p.name, sum(t.quantity) AS units
           FROM takings t JOIN products p ON t.product_id = p.id GROUP BY 1, 2),
     r AS (SELECT *, row_number() OVER (PARTITION BY month_start ORDER BY units DESC, name) AS rn FROM u)
SELECT month_start, name, CAST(units AS BIGINT) AS units FROM r WHERE rn = 1
"""


def dormant_products(products: DataFrame, takings: DataFrame, as_of: dt.date, days: int = 90) -> DataFrame:
    """Products with no taking dated in the ``days`` days up to ``as_of``, with their last sale on or before it.

    Takings are reduced to one row per product (latest date on or before
    ``as_of``, and whether any falls in the window) before the catalogue join.
    """
    window_start = as_of - dt.timedelta(days=days - 1)
    past = takings.where(F.col("product_id").isNotNull() & (F.col("date") <= F.lit(as_of)))
    last = past.groupBy("product_id").agg(
        F.max("date").alias("last_sale_date"),
        F.max(F.col("date") >= F.lit(window_start)).alias("recent"))
    joined = products.select(F.col("id").alias("product_id"), "name").join(last, "product_id", "left")
    return (joined.where(~F.coalesce("recent", F.lit(False)))
                  .select(F.col("product_id").alias("id"), "name", "last_sale_date"))


DORMANT_PRODUCTS_SQL = """
SELECT p.id, p.name, (SELECT max(t.date) FROM takings t WHERE t.product_id = p.id AND t.date <= DATE '$as_of') AS last_sale_date
FROM products p
WHERE NOT EXISTS (SELECT 1 FROM takings t WHERE t.product_id = p.id
                  AND t.date >= DATE '$as_of' - INTERVAL ($days - 1) DAY AND t.date <= DATE '$as_of')
"""
