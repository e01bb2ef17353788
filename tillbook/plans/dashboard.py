"""The back-office dashboard as one nested row, for one period or for every month.

The single-period report holds the profit summary, best seller, low-stock
list, seven-period trend and expense breakdown.  All figures from takings and
expenses come from one pass over each table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.periods import Period, in_range, period_label, period_start, trend_periods
from tillbook.operators import finance, rankings, stock, trend
from tillbook.operators.common import money
from tillbook.vocabulary import NO_PRODUCT

#: Periods in the chart, the reported one included.
CHART_POINTS = 7
BREAKDOWN_TYPE = "array<struct<label:string,amount:decimal(38,2)>>"


def _breakdown_item() -> Column:
    return F.struct((-F.col("amount")).alias("k"), F.col("label").alias("label"), money("amount").alias("amount"))


def _listed(items: Column) -> Column:
    """The (label, amount) list by amount descending, then label ascending."""
    return F.transform(F.array_sort(items), lambda s: F.struct(s["label"].alias("label"), s["amount"].alias("amount")))


def dashboard_report(products: DataFrame, inventory: DataFrame, takings: DataFrame, expenses: DataFrame,
                     period: Period) -> DataFrame:
    """One row: ``today``, ``low_stock``, ``weekly_chart``, ``expense_breakdown`` for ``period``.

    Takings and expenses of the charted periods are each scanned once, summed
    by period and product name or label, and reduced to one row together.
    """
    periods = trend_periods(period, CHART_POINTS)
    charted = in_range("date", periods[0].start, periods[-1].end)
    start = period_start("date", period.grain).alias("period_start")
    catalog = products.select(F.col("id").alias("product_id"), "name", "cost_price", F.lit(True).alias("known"))
    sales = (takings.where(charted).groupBy(start, "product_id")
                    .agg(F.sum("total_price").alias("revenue"), F.sum("quantity").alias("units"))
                    .join(catalog, "product_id", "left").groupBy("period_start", "known", "name")
                    .agg(F.sum("revenue").alias("revenue"), F.sum(F.col("units") * F.col("cost_price")).alias("cogs"),
                         F.sum("units").cast("bigint").alias("units")))
    spent = (expenses.where(charted).groupBy(start, F.col("description").alias("label"))
                     .agg(F.sum("amount").alias("amount")).withColumn("spent", F.lit(True)))

    now = F.col("period_start") == F.lit(period.start)
    best = F.min(F.when(now & F.col("known"), F.struct((-F.col("units")).alias("neg_units"), "name")))
    labels = F.collect_list(F.when(now & F.col("spent"), _breakdown_item()))
    chart = [F.struct(period_label(F.lit(p.start), period.grain).alias("date"),
                      *(money(F.sum(F.when(F.col("period_start") == F.lit(p.start), F.col(total)))).alias(name)
                        for total, name in (("revenue", "revenue"), ("amount", "expenses")))) for p in periods]
    figures = sales.unionByName(spent, allowMissingColumns=True).agg(
        *(money(F.sum(F.when(now, F.col(total)))).alias(total) for total in ("revenue", "cogs", "amount")),
        best.alias("best"), F.array(*chart).alias("weekly_chart"), _listed(labels).alias("expense_breakdown"))
    today = F.struct(
        "revenue", F.col("amount").alias("expenses"),
        (F.col("revenue") - F.col("cogs") - F.col("amount")).cast("decimal(38,2)").alias("net_profit"),
        F.struct(F.coalesce("best.name", F.lit(NO_PRODUCT)).alias("name"),
                 F.coalesce(-F.col("best.neg_units"), F.lit(0)).cast("bigint").alias("quantity")).alias("best_seller"))

    low_list = stock.low_stock(products, inventory).agg(F.array_sort(F.collect_list(F.struct(
        "id", "name", "category", "low_stock_threshold", "current_stock"))).alias("low_stock"))
    return (figures.join(F.broadcast(low_list))  # one row each
                   .select(today.alias("today"), "low_stock", "weekly_chart", "expense_breakdown"))


def dashboard_by_month(products: DataFrame, takings: DataFrame, expenses: DataFrame) -> DataFrame:
    """Per month with any taking or expense: the four figures, the best seller and the full breakdown."""
    profit = finance.profit_by_period(takings, expenses, products, "monthly")
    best = rankings.best_seller_by_period(takings, products, "monthly")
    by_label = (expenses.groupBy(F.trunc("date", "month").alias("period_start"), F.col("description").alias("label"))
                        .agg(F.sum("amount").alias("amount")))
    breakdown = by_label.groupBy("period_start").agg(_listed(F.collect_list(_breakdown_item())).alias("breakdown"))
    joined = profit.join(best, "period_start", "left").join(breakdown, "period_start", "left")
    return joined.select(
        F.date_format("period_start", "yyyy-MM").alias("month"), "revenue", "cogs", "expenses", "net_profit",
        F.coalesce("name", F.lit("-")).alias("best_seller_name"),
        F.coalesce("units", F.lit(0)).cast("bigint").alias("best_seller_units"),
        F.coalesce("breakdown", F.expr(f"CAST(array() AS {BREAKDOWN_TYPE})")).alias("breakdown"))


DASHBOARD_BY_MONTH_SQL = """
WITH p AS (""" + finance.PROFIT_BY_PERIOD_SQL.replace("$period", "CAST(date_trunc('month', date) AS DATE)").replace("$key", "month_start") + """),
     u AS (SELECT CAST(date_trunc('month', t.date) AS DATE) AS month_start, pr.name, sum(t.quantity) AS units
           FROM takings t JOIN products pr ON t.product_id = pr.id GROUP BY 1, 2),
     b AS (SELECT month_start, name, units FROM u
           QUALIFY row_number() OVER (PARTITION BY month_start ORDER BY units DESC, name) = 1),
     l AS (SELECT CAST(date_trunc('month', date) AS DATE) AS month_start, description AS label, sum(amount) AS amount
           FROM expenses GROUP BY 1, 2),
     k AS (SELECT month_start, list({'label': label, 'amount': CAST(amount AS DECIMAL(38,2))} ORDER BY amount DESC, label) AS breakdown
           FROM l GROUP BY 1)
SELECT strftime(p.month_start, '%Y-%m') AS month, p.revenue, p.cogs, p.expenses, p.net_profit,
       coalesce(b.name, '-') AS best_seller_name, CAST(coalesce(b.units, 0) AS BIGINT) AS best_seller_units,
       coalesce(k.breakdown, []) AS breakdown
FROM p LEFT JOIN b ON b.month_start = p.month_start LEFT JOIN k ON k.month_start = p.month_start
"""

DASHBOARD_REPORT_SQL = """
WITH s AS (""" + finance.PROFIT_SUMMARY_SQL + """),
     bs AS (""" + rankings.BEST_SELLER_SQL + """),
     st AS (SELECT product_id, sum(CASE WHEN type = 'IN' THEN quantity WHEN type = 'OUT' THEN -quantity ELSE 0 END) AS stock
            FROM inventory GROUP BY 1),
     ls AS (SELECT p.id, p.name, p.category, p.low_stock_threshold, CAST(coalesce(st.stock, 0) AS BIGINT) AS current_stock
            FROM products p LEFT JOIN st ON st.product_id = p.id
            WHERE coalesce(st.stock, 0) <= p.low_stock_threshold),
     lsl AS (SELECT coalesce(list({'id': id, 'name': name, 'category': category,
                                   'low_stock_threshold': low_stock_threshold, 'current_stock': current_stock}
                                  ORDER BY id), []) AS low_stock FROM ls),
     tr AS (""" + trend.TREND_SQL.replace("$first", "$tfirst").replace("$last", "$tlast").replace("$end", "$tend") + """),
     trl AS (SELECT list({'date': label, 'revenue': revenue, 'expenses': expenses} ORDER BY label) AS weekly_chart FROM tr),
     eb AS (SELECT description AS label, CAST(sum(amount) AS DECIMAL(38,2)) AS amount FROM expenses
            WHERE date >= DATE '$start' AND date < DATE '$end' GROUP BY 1),
     ebl AS (SELECT coalesce(list({'label': label, 'amount': amount} ORDER BY amount DESC, label), []) AS expense_breakdown FROM eb)
SELECT {'revenue': s.revenue, 'expenses': s.expenses, 'net_profit': s.net_profit,
        'best_seller': {'name': bs.name, 'quantity': bs.units}} AS today,
       lsl.low_stock, trl.weekly_chart, ebl.expense_breakdown
FROM s, bs, lsl, trl, ebl
"""
