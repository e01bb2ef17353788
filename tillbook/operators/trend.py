"""Seven-period revenue and expense trends, zero-filled.

The calendar of periods is generated inside Spark (``sequence`` + ``explode``),
both fact tables are filtered to the calendar's date range (pushed into the
scan) and reduced to one row per period before the calendar is left-joined to
them.  Joining raw takings and raw expenses to one calendar, as a naive plan
would, multiplies each period's rows (m takings x n expenses); the totals here
never depend on the other table's row count.  :func:`trend_fanout` reproduces
those inflated figures from the totals, for reconciling old reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.formatting import chart_label
from tillbook.functions.periods import Period, in_range, period_label, period_start, trend_periods
from tillbook.operators.common import money

_STEP = {"daily": "INTERVAL 1 DAY", "monthly": "INTERVAL 1 MONTH", "yearly": "INTERVAL 1 YEAR"}


def calendar(spark: SparkSession, period: Period, points: int = 7) -> DataFrame:
    """``period_start, label`` of the ``points`` periods ending with ``period``."""
    periods = trend_periods(period, points)
    days = F.sequence(F.lit(periods[0].start), F.lit(periods[-1].start), F.expr(_STEP[period.grain]))
    return (spark.range(1).select(F.explode(days).alias("period_start"))
                 .withColumn("label", period_label("period_start", period.grain)))


def period_totals(takings: DataFrame, expenses: DataFrame, period: Period, points: int) -> DataFrame:
    periods = trend_periods(period, points)
    lo, hi = periods[0].start, periods[-1].end
    spark = takings.sparkSession
    sales = (takings.where(in_range("date", lo, hi))
                    .groupBy(period_start("date", period.grain).alias("period_start"))
                    .agg(F.sum("total_price").alias("revenue"), F.count(F.lit(1)).alias("takings_rows")))
    spend = (expenses.where(in_range("date", lo, hi))
                     .groupBy(period_start("date", period.grain).alias("period_start"))
                     .agg(F.sum("amount").alias("expenses"), F.count(F.lit(1)).alias("expense_rows")))
    return (calendar(spark, period, points)
            .join(sales, "period_start", "left")
            .join(spend, "period_start", "left"))


def trend_with_captions(takings: DataFrame, expenses: DataFrame, period: Period, points: int = 7) -> DataFrame:
    """:func:`trend` plus ``caption``: the point's year, Thai short month or Thai short weekday, for charts."""
    totals = period_totals(takings, expenses, period, points)
    return (totals.orderBy("period_start")
                  .select("label", chart_label("period_start", period.grain).alias("caption"),
                          money("revenue").alias("revenue"), money("expenses").alias("expenses")))


def trend(takings: DataFrame, expenses: DataFrame, period: Period, points: int = 7) -> DataFrame:
    """``label, revenue, expenses`` for the ``points`` periods ending with ``period``, ascending."""
    totals = period_totals(takings, expenses, period, points)
    return (totals.orderBy("period_start")
                  .select("label", money("revenue").alias("revenue"), money("expenses").alias("expenses")))


def trend_fanout(takings: DataFrame, expenses: DataFrame, period: Period, points: int = 7) -> DataFrame:
    """The inflated figures of a calendar joined to raw rows of both tables.

    revenue is R x n when the period has n > 0 expense rows, else R; expenses
    is E x m when it has m > 0 takings, else E.
    """
    totals = period_totals(takings, expenses, period, points)
    revenue = money("revenue") * F.coalesce(F.nullif(F.col("expense_rows"), F.lit(0)), F.lit(1))
    spent = money("expenses") * F.coalesce(F.nullif(F.col("takings_rows"), F.lit(0)), F.lit(1))
    return (totals.orderBy("period_start")
                  .select("label", revenue.cast("decimal(38,2)").alias("revenue"),
                          spent.cast("decimal(38,2)").alias("expenses")))


#: DuckDB strftime patterns printing the same labels as LABEL_FORMAT.
DUCKDB_LABEL_FORMAT = {"daily": "%Y-%m-%d", "monthly": "%Y-%m", "yearly": "%Y"}

#: True totals per trend period; ``$unit`` is day, month or year and ``$fmt`` its label pattern.
TREND_SQL = """
WITH cal AS (SELECT CAST(d AS DATE) AS period_start
             FROM generate_series(DATE '$first', DATE '$last', INTERVAL 1 $unit) g(d)),
     r AS (SELECT CAST(date_trunc('$unit', date) AS DATE) AS k, sum(total_price) AS revenue, count(*) AS m
           FROM takings WHERE date >= DATE '$first' AND date < DATE '$end' GROUP BY 1),
     x AS (SELECT CAST(date_trunc('$unit', date) AS DATE) AS k, sum(amount) AS expenses, count(*) AS n
           FROM expenses WHERE date >= DATE '$first' AND date < DATE '$end' GROUP BY 1)
SELECT strftime(cal.period_start, '$fmt') AS label,
       CAST(coalesce(r.revenue, 0) AS DECIMAL(38,2)) AS revenue,
       CAST(coalesce(x.expenses, 0) AS DECIMAL(38,2)) AS expenses
FROM cal LEFT JOIN r ON r.k = cal.period_start LEFT JOIN x ON x.k = cal.period_start
ORDER BY cal.period_start
"""

#: The raw calendar x takings x expenses join that inflates each period's figures.
TREND_FANOUT_SQL = """
WITH cal AS (SELECT CAST(d AS DATE) AS period_start
             FROM generate_series(DATE '$first', DATE '$last', INTERVAL 1 $unit) g(d)),
     r AS (SELECT CAST(date_trunc('$unit', date) AS DATE) AS k, sum(total_price) AS revenue, count(*) AS m
           FROM takings WHERE date >= DATE '$first' AND date < DATE '$end' GROUP BY 1),
     x AS (SELECT CAST(date_trunc('$unit', date) AS DATE) AS k, sum(amount) AS expenses, count(*) AS n
           FROM expenses WHERE date >= DATE '$first' AND date < DATE '$end' GROUP BY 1)
SELECT strftime(cal.period_start, '$fmt') AS label,
       CAST(coalesce(r.revenue, 0) * coalesce(nullif(x.n, 0), 1) AS DECIMAL(38,2)) AS revenue,
       CAST(coalesce(x.expenses, 0) * coalesce(nullif(r.m, 0), 1) AS DECIMAL(38,2)) AS expenses
FROM cal LEFT JOIN r ON r.k = cal.period_start LEFT JOIN x ON x.k = cal.period_start
ORDER BY cal.period_start
"""


def trend_sql_params(period: Period, points: int = 7) -> dict[str, str]:
    """Values for the ``$`` placeholders of :data:`TREND_SQL` and :data:`TREND_FANOUT_SQL`."""
    periods = trend_periods(period, points)
    unit = {"daily": "day", "monthly": "month", "yearly": "year"}[period.grain]
    return {"first": periods[0].start.isoformat(), "last": periods[-1].start.isoformat(),
            "end": periods[-1].end.isoformat(), "unit": unit, "fmt": DUCKDB_LABEL_FORMAT[period.grain]}
