"""Daily demand forecast per product, to anticipate low stock.

For each product the forecast of a future day is the mean of its units sold
on the same weekday over the trailing ``weeks`` weeks before ``as_of``
(days without takings count as 0), blended half and half with its mean daily
units over the whole trailing window to damp noisy weekdays.  Projected stock
subtracts the cumulative forecast from the current all-time stock, flagging
the first day it reaches the low-stock threshold.

Everything is built-in aggregation: takings are reduced to one row per
(product, weekday) before anything else, and the horizon is expanded with
``sequence`` per product (``horizon_days`` rows each).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.operators.stock import current_stock


def demand_forecast(takings: DataFrame, inventory: DataFrame, products: DataFrame, as_of: dt.date,
                    horizon_days: int = 14, weeks: int = 8) -> DataFrame:
    """``product_id, name, forecast_date, forecast_units, current_stock, low_stock_threshold, projected_stock, below_threshold``."""
    window_days = 7 * weeks
    start = as_of - dt.timedelta(days=window_days - 1)
    recent = takings.where(F.col("product_id").isNotNull() & (F.col("date") >= F.lit(start))
                           & (F.col("date") <= F.lit(as_of)))
    by_weekday = (recent.groupBy("product_id", F.dayofweek("date").alias("weekday"))
                        .agg(F.sum("quantity").alias("units")))
    # Each weekday occurs exactly ``weeks`` times in the trailing window.
    weekday_mean = by_weekday.withColumn("weekday_mean", F.col("units") / F.lit(float(weeks)))
    overall = by_weekday.groupBy("product_id").agg((F.sum("units") / F.lit(float(window_days))).alias("daily_mean"))

    catalogue = products.select(F.col("id").alias("product_id"), "name", "low_stock_threshold")
    stock = current_stock(inventory)
    horizon = F.sequence(F.lit(as_of + dt.timedelta(days=1)), F.lit(as_of + dt.timedelta(days=horizon_days)))
    days = (catalogue.join(overall, "product_id", "left")
                     .join(stock, "product_id", "left")
                     .withColumn("forecast_date", F.explode(horizon))
                     .withColumn("weekday", F.dayofweek("forecast_date")))
    joined = days.join(weekday_mean.select("product_id", "weekday", "weekday_mean"), ["product_id", "weekday"], "left")
    units = (F.lit(0.5) * F.coalesce("weekday_mean", F.lit(0.0)) + F.lit(0.5) * F.coalesce("daily_mean", F.lit(0.0)))
    upto = Window.partitionBy("product_id").orderBy("forecast_date").rowsBetween(Window.unboundedPreceding, 0)
    out = (joined.withColumn("forecast_units", units)
                 .withColumn("current_stock", F.coalesce("current_stock", F.lit(0)).cast("bigint"))
                 .withColumn("projected_stock", F.col("current_stock") - F.sum("forecast_units").over(upto)))
    return out.select("product_id", "name", "forecast_date", F.round("forecast_units", 3).alias("forecast_units"),
                      "current_stock", "low_stock_threshold", F.round("projected_stock", 3).alias("projected_stock"),
                      (F.col("projected_stock") <= F.col("low_stock_threshold")).alias("below_threshold"))


def reorder_plan(forecast: DataFrame) -> DataFrame:
    """Per product, what to reorder so the forecast horizon ends above the low-stock threshold.

    From :func:`demand_forecast` rows: ``forecast_units`` is the horizon's
    total forecast, ``reorder_quantity`` the whole units needed so that
    current stock minus that demand stays above the threshold (0 when it
    already does), and ``stockout_date`` the first forecast day whose
    projected stock is at or below zero (NULL if none).  One aggregate per
    product over ``horizon_days`` rows each.
    """
    threshold_gap = F.col("forecast_units") + F.col("low_stock_threshold") - F.col("current_stock")
    per_product = forecast.groupBy("product_id", "name", "current_stock", "low_stock_threshold").agg(
        F.round(F.sum("forecast_units"), 3).alias("forecast_units"),
        F.min(F.when(F.col("projected_stock") <= 0, F.col("forecast_date"))).alias("stockout_date"))
    return per_product.select(
        "product_id", "name", "current_stock", "low_stock_threshold", "forecast_units",
        F.when(threshold_gap < 0, 0).otherwise(F.floor(threshold_gap) + 1).cast("bigint").alias("reorder_quantity"), "stockout_date")
