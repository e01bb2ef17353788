"""Figures that depend on when something was known: past costs, and mistakes mended in hindsight."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.periods import period_start
from tillbook.operators.common import money
from tillbook.operators.finance import profit_by_period
from tillbook.operators.ingest import _blank_sql, _decimal_sql, _id_sql
from tillbook.operators.sequence import with_previous

#: Years from 2500 to 2599 are taken for Buddhist-era years, which run 543 ahead.
BUDDHIST_YEARS = (2500, 2599)
BUDDHIST_OFFSET = 543

_ENTRY = ["product_id", "quantity", "total_price", "payment_type", "sale_type", "date"]


def profit_at_past_cost(takings: DataFrame, expenses: DataFrame, products: DataFrame, changes: DataFrame) -> DataFrame:
    """Monthly profit and loss with each taking's goods at the cost in force on its date.

    ``changes`` are parsed catalogue edits (``ingest.clean_product_changes``).  Those received up to a date (UTC) set
    the cost on it, the highest ``seq`` winning; before the first one the catalogue's cost holds.  ``restated_cogs``
    uses the cost after all edits instead.

    Takings are reduced to one row per product and date first, so the walk through a product's dates sees no more rows
    than there are dates, however many takings the product has.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("received_at") / 86400).cast("int"))
    edits = (changes.where(F.col("reason").isNull() & F.col("target").isNotNull())
                    .join(products.select(F.col("id").alias("target")), "target", "left_semi")
                    .groupBy(F.col("target").alias("product_id"), day.alias("date"))
                    .agg(F.max(F.struct("seq", "cost_price")).alias("cost")))
    catalogue = products.select(F.col("id").alias("product_id"), F.lit("0001-01-01").cast("date").alias("date"),
                                F.struct(F.lit(-2**63).cast("long").alias("seq"), "cost_price").alias("cost"))
    sold = takings.groupBy("product_id", "date").agg(F.sum("total_price").alias("revenue"), F.sum("quantity").alias("units"))
    rows = sold.unionByName(catalogue.unionByName(edits), allowMissingColumns=True)
    product = Window.partitionBy("product_id")
    known = F.max("cost").over(product.orderBy("date").rangeBetween(Window.unboundedPreceding, 0))
    costed = rows.select("date", "revenue", "units", known.alias("then"), F.max("cost").over(product).alias("last"))
    none = F.lit(None).cast("decimal(10,2)")
    sales = costed.where(F.col("revenue").isNotNull()).select(
        period_start("date", "monthly").alias("month_start"), "revenue",
        (F.col("units") * F.col("then.cost_price")).alias("cogs"),
        (F.col("units") * F.col("last.cost_price")).alias("restated_cogs"), none.alias("expenses"))
    spend = expenses.select(period_start("date", "monthly").alias("month_start"), none.alias("revenue"), none.alias("cogs"),
                            none.alias("restated_cogs"), F.col("amount").alias("expenses"))
    parts = ["revenue", "cogs", "restated_cogs", "expenses"]
    months = sales.unionByName(spend).groupBy("month_start").agg(*[money(F.sum(c)).alias(c) for c in parts])
    return months.withColumn("net_profit", (F.col("revenue") - F.col("cogs") - F.col("expenses")).cast("decimal(38,2)"))


def price_history(products: DataFrame, changes: DataFrame, takings: DataFrame) -> DataFrame:
    """Each product's spans of unchanged cost and selling price, with the units and revenue of its takings in each.

    ``changes`` are parsed catalogue edits (``ingest.clean_product_changes``).  Of those received up to a date (UTC) the
    one with the highest ``seq`` sets the prices on it; before the first one the catalogue's hold.  ``valid_from`` and
    ``valid_to`` are the span's first and last date, null where it is open.

    Takings are reduced to one row per product and date before they meet the spans, as for past costs.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("received_at") / 86400).cast("int"))
    known = products.select(F.col("id").alias("product_id"))
    edits = (changes.where(F.col("reason").isNull()).withColumnRenamed("target", "product_id").join(known, "product_id", "left_semi")
                    .groupBy("product_id", day.alias("date")).agg(F.max(F.struct("seq", "cost_price", "selling_price")).alias("prices")))
    catalogue = products.select(F.col("id").alias("product_id"), F.lit("0001-01-01").cast("date").alias("date"),
                                F.struct(F.lit(-2**63).cast("long").alias("seq"), "cost_price", "selling_price").alias("prices"))
    sold = (takings.join(known, "product_id", "left_semi").groupBy("product_id", "date")
                   .agg(F.sum("quantity").alias("units"), F.sum("total_price").alias("revenue")))
    dates = (sold.unionByName(catalogue.unionByName(edits), allowMissingColumns=True).groupBy("product_id", "date")
                 .agg(F.max("prices").alias("prices"), F.sum("units").alias("units"), F.sum("revenue").alias("revenue")))
    along = Window.partitionBy("product_id").orderBy("date")
    priced = dates.withColumn("prices", F.max("prices").over(along)).select(
        "product_id", "date", "units", "revenue", "prices.cost_price", "prices.selling_price")
    before = F.lag(F.struct("cost_price", "selling_price")).over(along)
    changed = F.when(before != F.struct("cost_price", "selling_price"), 1).otherwise(0)
    spans = (priced.withColumn("changed", changed).withColumn("version", (F.sum("changed").over(along) + 1).cast("int"))
                   .groupBy("product_id", "version").agg(
                       F.min("date").alias("first"), F.first("cost_price").alias("cost_price"),
                       F.first("selling_price").alias("selling_price"),
                       F.coalesce(F.sum("units"), F.lit(0)).alias("units"), money(F.sum("revenue")).alias("revenue")))
    later = F.lead("first").over(Window.partitionBy("product_id").orderBy("version"))
    return spans.select("product_id", "version", F.when(F.col("version") > 1, F.col("first")).alias("valid_from"),
                        F.date_sub(later, 1).alias("valid_to"), "cost_price", "selling_price", "units", "revenue")


#: Spans from the edits alone, then each taking put into the span that holds its date.
PRICE_HISTORY_SQL = f"""
WITH r AS (SELECT * FROM product_changes QUALIFY row_number() OVER (PARTITION BY seq ORDER BY received_at) = 1),
e AS (SELECT {_id_sql('id')} AS product_id, CAST(received_at AS DATE) AS day, seq,
             coalesce(TRY_CAST({_decimal_sql('cost_price')} AS DECIMAL(10,2)), 0) AS cost_price,
             coalesce(TRY_CAST({_decimal_sql('selling_price')} AS DECIMAL(10,2)), 0) AS selling_price
      FROM r WHERE NOT {_blank_sql('name')} AND {_id_sql('id')} IN (SELECT id FROM products)
      UNION ALL SELECT id, DATE '0001-01-01', -1, cost_price, selling_price FROM products),
d AS (SELECT DISTINCT a.product_id, a.day, first_value(b.cost_price) OVER w AS cost_price, first_value(b.selling_price) OVER w AS selling_price
      FROM e a JOIN e b ON b.product_id = a.product_id AND b.day <= a.day
      WINDOW w AS (PARTITION BY a.product_id, a.day ORDER BY b.seq DESC)),
v AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY day) AS version,
             lead(day) OVER (PARTITION BY product_id ORDER BY day) AS later
      FROM (SELECT * FROM d QUALIFY (cost_price, selling_price) IS DISTINCT FROM
            (lag(cost_price) OVER (PARTITION BY product_id ORDER BY day), lag(selling_price) OVER (PARTITION BY product_id ORDER BY day))) c)
SELECT v.product_id, CAST(version AS INTEGER) AS version, CASE WHEN version > 1 THEN day END AS valid_from,
       CAST(later - INTERVAL 1 DAY AS DATE) AS valid_to, cost_price, selling_price,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units, CAST(coalesce(sum(total_price), 0) AS DECIMAL(38,2)) AS revenue
FROM v LEFT JOIN takings t ON t.product_id = v.product_id AND t.date >= day AND (later IS NULL OR t.date < later)
GROUP BY v.product_id, version, day, later, cost_price, selling_price
"""


def common_era(date: Column | str) -> Column:
    """The date, moved back to the common era if its year was typed in the Buddhist one (29 February may become 28)."""
    d = F.col(date) if isinstance(date, str) else date
    return F.when(F.year(d).between(*BUDDHIST_YEARS), F.add_months(d, -12 * BUDDHIST_OFFSET)).otherwise(d)


def with_common_era(rows: DataFrame) -> DataFrame:
    """Rows with ``date`` corrected and the stored one beside it as ``stored_date``."""
    return rows.withColumn("stored_date", F.col("date")).withColumn("date", common_era("date"))


def mark_repeats(takings: DataFrame) -> DataFrame:
    """Add boolean ``repeated``: the taking equals the one just before it, by id, in all but the id."""
    before = with_previous(takings, "id", _ENTRY, "_before")
    same = F.lit(True)
    for c in _ENTRY:
        same = same & F.col(c).eqNullSafe(F.col(f"_before.{c}"))
    return before.withColumn("repeated", F.col("_before").isNotNull() & same).drop("_before")


def profit_before_and_after(before: tuple[DataFrame, DataFrame], after: tuple[DataFrame, DataFrame],
                            products: DataFrame) -> DataFrame:
    """Monthly profit and loss of the tables ``after`` (takings, expenses), with the net profit of those ``before``."""
    new = profit_by_period(*after, products, "monthly").withColumnRenamed("period_start", "month_start")
    old = profit_by_period(*before, products, "monthly").select(
        F.col("period_start").alias("month_start"), F.col("net_profit").alias("net_profit_before"))
    figures = ["revenue", "cogs", "expenses", "net_profit", "net_profit_before"]
    return new.join(old, "month_start", "full").select("month_start", *[money(c).alias(c) for c in figures])


PROFIT_AT_PAST_COST_SQL = f"""
WITH c AS (
  SELECT seq, CAST(received_at AS DATE) AS day, {_id_sql('id')} AS product_id,
         coalesce(TRY_CAST({_decimal_sql('cost_price')} AS DECIMAL(10,2)), 0) AS cost
  FROM (SELECT * FROM product_changes QUALIFY row_number() OVER (PARTITION BY seq ORDER BY received_at) = 1) r
  WHERE NOT {_blank_sql('name')}),
t AS (
  SELECT CAST(date_trunc('month', t.date) AS DATE) AS k, t.total_price AS revenue,
         t.quantity * coalesce((SELECT arg_max(c.cost, c.seq) FROM c WHERE c.product_id = p.id AND c.day <= t.date), p.cost_price) AS cogs,
         t.quantity * coalesce((SELECT arg_max(c.cost, c.seq) FROM c WHERE c.product_id = p.id), p.cost_price) AS restated
  FROM takings t LEFT JOIN products p ON p.id = t.product_id),
m AS (
  SELECT k, revenue, cogs, restated, 0 AS expenses FROM t
  UNION ALL SELECT CAST(date_trunc('month', date) AS DATE), 0, 0, 0, amount FROM expenses),
s AS (SELECT k, coalesce(sum(revenue), 0) AS r, coalesce(sum(cogs), 0) AS c, coalesce(sum(restated), 0) AS n, sum(expenses) AS e
      FROM m GROUP BY k)
SELECT k AS month_start, CAST(r AS DECIMAL(38,2)) AS revenue, CAST(c AS DECIMAL(38,2)) AS cogs,
       CAST(n AS DECIMAL(38,2)) AS restated_cogs, CAST(e AS DECIMAL(38,2)) AS expenses,
       CAST(r - c - e AS DECIMAL(38,2)) AS net_profit
FROM s
"""

_COMMON_ERA_SQL = "CASE WHEN year(date) BETWEEN 2500 AND 2599 THEN CAST(date - INTERVAL 543 YEAR AS DATE) ELSE date END"

REPAIR_LEDGER_SQL = f"""
WITH d AS (SELECT * REPLACE ({_COMMON_ERA_SQL} AS date) FROM takings),
kept AS (
  SELECT * FROM d
  QUALIFY lag(id) OVER (ORDER BY id) IS NULL
       OR (product_id, quantity, total_price, payment_type, sale_type, date) IS DISTINCT FROM
          (lag(product_id) OVER (ORDER BY id), lag(quantity) OVER (ORDER BY id), lag(total_price) OVER (ORDER BY id),
           lag(payment_type) OVER (ORDER BY id), lag(sale_type) OVER (ORDER BY id), lag(date) OVER (ORDER BY id))),
m AS (
  SELECT date, total_price AS r, quantity * cost_price AS c, 0 AS e, 0 AS b FROM kept LEFT JOIN products p ON p.id = product_id
  UNION ALL SELECT {_COMMON_ERA_SQL}, 0, 0, amount, 0 FROM expenses
  UNION ALL SELECT date, 0, 0, 0, total_price - coalesce(quantity * cost_price, 0)
            FROM takings LEFT JOIN products p ON p.id = product_id
  UNION ALL SELECT date, 0, 0, 0, -amount FROM expenses),
s AS (SELECT CAST(date_trunc('month', date) AS DATE) AS k, sum(r) AS r, coalesce(sum(c), 0) AS c, sum(e) AS e, sum(b) AS b
      FROM m GROUP BY 1)
SELECT k AS month_start, CAST(r AS DECIMAL(38,2)) AS revenue, CAST(c AS DECIMAL(38,2)) AS cogs,
       CAST(e AS DECIMAL(38,2)) AS expenses, CAST(r - c - e AS DECIMAL(38,2)) AS net_profit,
       CAST(b AS DECIMAL(38,2)) AS net_profit_before
FROM s
"""
