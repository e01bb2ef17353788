"""Past costs, lots, repairs, validation and closing the books: small cases worked out by hand, and what jobs write."""

from __future__ import annotations

import datetime as dt
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import rows as R
from ledger_tables import ODD, SMALL, duck, spark_rows, sql_rows
from tillbook.functions.periods import in_period, resolve_period
from tillbook.operators import history, ingest, stock, validate
from tillbook.operators.sequence import with_previous
from tillbook.plans import queries as q
from tillbook.schema import PRODUCT_CHANGES

D = dt.date


def test_a_cost_edit_counts_from_its_receipt_on(spark):
    products = R.products(spark, [(1, "bun", "x", 10, 20, 5), (2, "tea", "x", 3, 9, 5)])
    takings = R.takings(spark, [(1, 1, 1, 20, None, None, D(2026, 5, 31)), (2, 1, 1, 20, None, None, D(2026, 6, 1)),
                                (3, 1, 2, 40, None, None, D(2026, 6, 20)), (4, 2, 1, 9, None, None, D(2026, 6, 2)),
                                (5, 77, 1, 5, None, None, D(2026, 6, 2)), (6, None, 1, 7, None, None, D(2026, 6, 2))])
    expenses = R.expenses(spark, [(1, "gas", 4, D(2026, 7, 1))])
    # seq 3 arrives after seq 5, which still wins; seq 6 has no name; seq 7 names no product.
    edits = [(5, dt.datetime(2026, 6, 1, 23), "1", "bun", None, "12", "20", None),
             (3, dt.datetime(2026, 6, 10), "1", "bun", None, "99", "20", None),
             (6, dt.datetime(2026, 6, 1), "2", " ", None, "50", "9", None),
             (7, dt.datetime(2026, 6, 1), "77", "ghost", None, "50", "9", None)]
    changes = ingest.clean_product_changes(spark.createDataFrame(edits, PRODUCT_CHANGES))
    got = {r["month_start"]: tuple(int(x) for x in r[1:])
           for r in history.profit_at_past_cost(takings, expenses, products, changes).collect()}
    assert got == {D(2026, 5, 1): (20, 10, 12, 0, 10), D(2026, 6, 1): (81, 39, 39, 0, 42), D(2026, 7, 1): (0, 0, 0, 4, -4)}


def test_uses_take_from_the_oldest_lots(spark):
    rows = [(1, 1, "IN", 5, None, D(2026, 1, 2)), (2, 1, "IN", 4, None, D(2026, 1, 1)), (3, 1, "OUT", -3, None, D(2026, 1, 2)),
            (4, 1, "OUT", 6, None, D(2025, 1, 1)), (5, 2, "IN", 3, None, D(2026, 1, 1)), (6, 2, "OUT", 3, None, D(2026, 1, 1)),
            (7, 3, "OUT", 1, None, D(2026, 1, 1))]
    got = {tuple(r) for r in stock.stock_on_hand_by_lot(R.inventory(spark, rows), D(2026, 1, 3)).collect()}
    assert got == {(1, 1, D(2026, 1, 2), 5, 3, 1), (3, 1, D(2026, 1, 2), 3, 3, 1)}


def test_buddhist_leap_days_and_repeats_after_correction(spark):
    takings = R.takings(spark, [(1, 1, 1, 5, None, None, D(2560, 2, 28)), (2, 1, 1, 5, None, None, D(2017, 2, 28)),
                                (3, 1, 1, 5, None, None, D(2560, 2, 29)), (4, 1, 2, 5, None, None, D(2600, 1, 1))])
    got = {r["id"]: (r["date"], r["repeated"]) for r in history.mark_repeats(history.with_common_era(takings)).collect()}
    assert got == {1: (D(2017, 2, 28), False), 2: (D(2017, 2, 28), True), 3: (D(2017, 2, 28), True), 4: (D(2600, 1, 1), False)}


def test_repairing_repaired_tables_changes_nothing(spark, tmp_path):
    once = str(tmp_path / "once")
    q.repair_ledger(spark, str(SMALL), out=once)
    for table in ("takings", "expenses", "inventory"):
        pq.write_table(pq.read_table(f"{once}/{table}"), tmp_path / f"{table}.parquet")
    pq.write_table(pq.read_table(SMALL / "products.parquet"), tmp_path / "products.parquet")
    again = q.repair_ledger(spark, str(tmp_path), out=str(tmp_path / "twice"))
    assert again.where("net_profit != net_profit_before").count() == 0
    assert spark.read.parquet(str(tmp_path / "twice" / "repairs")).count() == 0
    repairs = spark.read.parquet(f"{once}/repairs")
    dropped = repairs.where("repair = 'dropped'").count()
    assert dropped > 0 and repairs.where("repair = 'date'").count() > 0
    assert spark.read.parquet(f"{once}/takings").count() + dropped == pq.read_table(SMALL / "takings.parquet").num_rows


def test_each_field_gets_its_first_problem(spark):
    sales = R.sale_requests(spark, [
        (1, " 5.00 ", None, " ", "2026-06-01", None, None), (2, "99999999.995", "x" * 51, None, "2026-02-30", "1.0", "2147483648"),
        (3, "9" * 60, None, None, None, "+7", "-1"), (4, None, None, None, " ", "9" * 30, "x"), (5, "1e3", "y" * 50, None, None, None, None)])
    got = {(r["seq"], p["field"], p["problem"]) for r in validate.with_problems(sales, "sale_requests").collect() for p in r["problems"]}
    assert got == {(2, "amount", "out_of_range"), (2, "payment_type", "too_long"), (2, "date", "bad_date"),
                   (2, "product_id", "not_whole"), (2, "quantity", "out_of_range"), (3, "amount", "out_of_range"),
                   (4, "amount", "missing"), (4, "product_id", "out_of_range"), (4, "quantity", "not_whole"),
                   (5, "amount", "not_number")}
    moves = R.movement_requests(spark, [(1, "1", "", "5", None, None), (2, "1", None, "5", None, None), (3, "1", " IN", "5", None, None)])
    assert {(r["seq"], p["problem"]) for r in validate.with_problems(moves, "movement_requests").collect() for p in r["problems"]} == {
        (1, "bad_type"), (2, "missing"), (3, "bad_type")}


def test_validated_requests_are_written_once_each(spark, tmp_path):
    faults = q.validate_requests(spark, str(SMALL), out=str(tmp_path / "out"))
    for table in validate.FIELDS:
        sound = spark.read.parquet(str(tmp_path / "out" / "sound" / table))
        held = spark.read.parquet(str(tmp_path / "out" / "quarantine" / table))
        stored = spark.read.parquet(str(SMALL / f"{table}.parquet"))
        assert sound.count() + held.count() == stored.select("seq").distinct().count()
        assert held.count() == faults.where(F.col("table_name") == table).select("seq").distinct().count()
    assert dict(spark.read.parquet(str(tmp_path / "out" / "sound" / "sale_requests")).dtypes)["amount"] == "decimal(10,2)"


def test_books_closed_again_after_a_stop_are_the_same(spark, tmp_path):
    state = str(tmp_path / "state")
    first = spark_rows(q.close_books(spark, str(SMALL), state_dir=state))
    assert spark_rows(q.close_books(spark, str(SMALL), state_dir=state)) == first
    asked = spark.read.parquet(str(SMALL / "product_deletions.parquet")).select("product_id")
    gone = asked.join(spark.read.parquet(str(SMALL / "products.parquet")).select(F.col("id").alias("product_id")), "product_id", "left_semi")
    assert gone.count() > 0
    for books in (tmp_path / "state" / "books").iterdir():
        for table in ("inventory", "takings"):
            assert spark.read.parquet(str(books / table)).join(gone, "product_id", "left_semi").count() == 0
        products = spark.read.parquet(str(books / "products"))
        assert products.count() == products.select("id").distinct().count()
        assert products.join(gone, products["id"] == gone["product_id"], "left_semi").count() == 0


def test_the_last_periods_of_the_calendar(spark):
    days = spark.createDataFrame([(D(9999, 12, 31),), (D(9998, 12, 31),)], "date date")
    for grain, key in (("yearly", "9999"), ("monthly", "9999-12"), ("daily", "9999-12-31")):
        assert days.where(in_period("date", resolve_period(grain, key))).count() == 1


def test_bulk_loaded_rows_are_complete_and_numbered_on(spark, tmp_path):
    q.load_requests(spark, str(SMALL), today="2026-06-30", out=str(tmp_path))
    for table in ("inventory", "takings", "expenses"):
        stored, loaded = spark.read.parquet(str(SMALL / f"{table}.parquet")), spark.read.parquet(str(tmp_path / "loaded" / table))
        last = stored.agg({"id": "max"}).first()[0]
        ids = sorted(r["id"] for r in loaded.select("id").collect())
        assert ids == list(range(last + 1, last + 1 + len(ids))) and ids
        assert loaded.columns == stored.columns and loaded.where("date IS NULL").count() == 0


@pytest.mark.parametrize("folder", [SMALL, ODD])
def test_price_history_equals_its_reference_sql(spark, folder):
    got = q.product_price_history(spark, str(folder))
    columns, want = sql_rows(duck(folder), history.PRICE_HISTORY_SQL)
    assert got.columns == columns
    assert spark_rows(got) == want
    assert got.where("version > 1").count() > 0


def test_repeats_are_found_without_large_tasks(spark, monkeypatch):
    monkeypatch.setattr(history, "with_previous", partial(with_previous, rows_per_bucket=1000))
    takings = spark.range(100_000).select(
        "id", F.lit(1).alias("product_id"), F.lit(1).alias("quantity"), F.floor(F.col("id") / 2).alias("total_price"),
        F.lit(None).cast("string").alias("payment_type"), F.lit("x").alias("sale_type"), F.lit("2026-01-01").cast("date").alias("date"))
    tasks = history.mark_repeats(takings).groupBy(F.spark_partition_id()).agg(
        F.count("*").alias("n"), F.count_if(F.col("repeated") == (F.col("id") % 2 == 1)).alias("right")).collect()
    assert sum(r["right"] for r in tasks) == 100_000 and max(r["n"] for r in tasks) < 10_000
