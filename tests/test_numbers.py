"""Numbers written with more decimals than are kept, deletions of unknown ids, reorders and order ranges."""

from __future__ import annotations

from decimal import Decimal

import pytest
import rows
from pyspark.sql import functions as F

from tillbook.functions.parsing import decimal_text, truncated_int_text
from tillbook.operators import forecast, maintain, sequence
from tillbook.operators.sequence import with_order_buckets, with_previous, with_row_numbers


@pytest.mark.parametrize("text, amount, units", [
    ("1.00499999999999", "1.00", 1), ("1.005", "1.01", 1), ("-1.005", "-1.01", -1), ("0.99999999999", "1.00", 0),
    ("2.99999999999", "3.00", 2), ("-2.99999999999", "-3.00", -2), (".5", "0.50", 0), ("7.", "7.00", 7),
    (" +12 ", "12.00", 12), ("1e3", None, None), (".", None, None), ("", None, None), (None, None, None)])
def test_only_the_digits_that_count_decide(spark, text, amount, units):
    df = spark.createDataFrame([(text,)], "t string")
    got = df.select(decimal_text("t"), truncated_int_text("t")).first()
    assert got[0] == (None if amount is None else Decimal(amount))
    assert got[1] == units


def test_deleting_an_unknown_product_changes_nothing(spark):
    products = rows.products(spark, [(1, "bun", "x", 1, 2, 10)])
    inventory = rows.inventory(spark, [(1, 1, "IN", 5, None, rows.D(2026, 1, 1)), (2, 9, "IN", 5, None, rows.D(2026, 1, 1))])
    takings = spark.createDataFrame([(1, 9)], "id long, product_id long")
    deletions = spark.createDataFrame([(9,)], "product_id long")
    report, *left = maintain.delete_products(products, inventory, takings, deletions)
    assert [tuple(r) for r in report.collect()] == [(9, False, 0, 0)]
    assert [df.count() for df in left] == [1, 2, 1]


def test_a_reorder_lifts_stock_above_the_threshold(spark):
    day = rows.D(2026, 1, 1)
    made = [(p, "x", day, 0.0, stock, 10, float(stock), True) for p, stock in ((1, 10), (2, 11), (3, 4))]
    df = spark.createDataFrame(made, "product_id long, name string, forecast_date date, forecast_units double, "
                                     "current_stock long, low_stock_threshold int, projected_stock double, below_threshold boolean")
    assert {r["product_id"]: r["reorder_quantity"] for r in forecast.reorder_plan(df).collect()} == {1: 1, 2: 0, 3: 7}


def test_an_outlier_does_not_crowd_the_other_rows(spark):
    df = spark.range(10_000).union(spark.createDataFrame([(10**15,)], "id long"))
    sizes = [r["count"] for r in with_order_buckets(df, "id").groupBy("_bucket").count().collect()]
    assert len(sizes) > 1 and max(sizes) < 2 * 10_001 / len(sizes)
    numbered = with_row_numbers(df, "id", "n").where(F.col("n") != F.least("id", F.lit(10_000)) + 1)
    assert numbered.count() == 0


def test_ranges_too_large_for_one_sample_are_cut_again(spark, monkeypatch):
    monkeypatch.setattr(sequence, "SAMPLED_KEYS", 600)
    ids = [*range(5000), *(10**12 + 3 * i for i in range(5000)), 10**17]
    df = spark.createDataFrame([(i,) for i in ids], "id long").repartition(7)
    sizes = [r["count"] for r in with_order_buckets(df, "id", 100).groupBy("_bucket").count().collect()]
    assert len(sizes) > 70 and max(sizes) <= 300
    numbered = {r["id"]: r["n"] for r in with_row_numbers(df, "id", "n", rows_per_bucket=100).collect()}
    assert numbered == {i: n for n, i in enumerate(sorted(ids), 1)}
    same = spark.createDataFrame([(7, i) for i in range(3000)], "day long, id long")
    assert with_order_buckets(same, "day", 100).select("_bucket").distinct().count() == 1


def test_no_task_gets_many_ranges(spark):
    df = spark.range(100_000)
    for placed in (with_previous(df, "id", ["id"], rows_per_bucket=1000), with_row_numbers(df, "id", "n", rows_per_bucket=1000)):
        sizes = [r["count"] for r in placed.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(sizes) == 100_000 and max(sizes) < 10_000


def test_many_ranges_are_dealt_evenly_to_few_tasks(spark):
    df = spark.range(100_000)
    for placed in (with_previous(df, "id", ["id"], rows_per_bucket=100), with_row_numbers(df, "id", "n", rows_per_bucket=100)):
        sizes = [r["count"] for r in placed.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(sizes) == 100_000 and len(sizes) == 200 and max(sizes) < 1000
