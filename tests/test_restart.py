"""Streams equal their batch twins across stops and restarts; intakes never apply a seq twice."""

from __future__ import annotations

import os
import shutil
import time

import pyarrow.parquet as pq

from ledger_tables import SMALL, spark_rows
from tillbook.operators.stock import current_stock
from tillbook.plans import queries as q
from tillbook.streaming import jobs as live
from tillbook.streaming import live as streams


def _split(table: str, target, parts: int) -> list:
    """Copy a table into ``parts`` files, in id (or seq) order, as a stream would deliver it."""
    data = pq.read_table(SMALL / f"{table}.parquet")
    key = "seq" if "seq" in data.column_names else "id"
    data = data.sort_by(key)
    size = -(-data.num_rows // parts)
    files = []
    for i in range(parts):
        path = target / f"part-{i:03d}.parquet"
        pq.write_table(data.slice(i * size, size), path)
        files.append(path)
    return files


def _stage(files, source, upto):
    """Deliver the first ``upto`` files into ``source``, each one visibly newer than the one before."""
    source.mkdir(exist_ok=True)
    base = time.time() - 1000
    for i, f in enumerate(files[:upto]):
        target = source / f.name
        if not target.exists():
            shutil.copy(f, target)
            os.utime(target, (base + i, base + i))


def test_live_stock_survives_a_restart(spark, tmp_path):
    files = _split("inventory", tmp_path, 4)
    source, state = tmp_path / "arriving", str(tmp_path / "state")
    _stage(files, source, 2)
    live.live_stock(spark, str(SMALL), state_dir=state, source=str(source), files_per_batch=1)
    _stage(files, source, 4)
    resumed = live.live_stock(spark, str(SMALL), state_dir=state, source=str(source), files_per_batch=1)
    again = live.live_stock(spark, str(SMALL), state_dir=state, source=str(source), files_per_batch=1)
    batch = q.catalog_with_stock(spark, str(SMALL)).select("id", "name", "low_stock_threshold", "current_stock", "status")
    assert spark_rows(resumed) == spark_rows(batch) == spark_rows(again)


def test_merged_sinks_give_the_same_result(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(streams, "MERGE_EVERY", 2)
    files = _split("expenses", tmp_path, 5)
    source, state = tmp_path / "arriving", str(tmp_path / "state")
    for arrived in (3, 5):
        _stage(files, source, arrived)
        got = live.live_expense_breakdown_by_month(spark, str(SMALL), state_dir=state, source=str(source), files_per_batch=1)
    assert spark_rows(got) == spark_rows(q.expense_breakdown_by_month(spark, str(SMALL)))
    merged = spark.read.parquet(f"{state}/sink-merged")
    assert {r[0] for r in merged.select("batch_id").distinct().collect()} == {1, 3}
    # Batches that are merged aren't read any more.
    shutil.rmtree(tmp_path / "state" / "sink" / "batch_id=0")
    assert spark_rows(streams.live_breakdown_result(spark, streams.StreamPaths("", f"{state}/sink"))) == spark_rows(got)


def test_an_intake_that_stopped_before_publishing_catches_up(spark, tmp_path):
    state = tmp_path / "sales"
    first = spark_rows(q.ingest_sales(spark, str(SMALL), state_dir=str(state)))
    published = {name: spark_rows(spark.read.parquet(str(state / name))) for name in ("appended", "quarantine")}
    shutil.rmtree(state / "quarantine")
    for part in sorted((state / "appended" / "run=1").glob("part-*"))[1:]:
        part.unlink()
    assert spark_rows(q.ingest_sales(spark, str(SMALL), state_dir=str(state))) == first
    assert {name: spark_rows(spark.read.parquet(str(state / name))) for name in published} == published


def test_live_profit_by_day_equals_batch_over_several_batches(spark, tmp_path):
    (tmp_path / "t").mkdir()
    (tmp_path / "e").mkdir()
    _stage(_split("takings", tmp_path / "t", 3), tmp_path / "takings", 3)
    _stage(_split("expenses", tmp_path / "e", 2), tmp_path / "expenses", 2)
    got = live.live_profit_by_day(spark, str(SMALL), takings_source=str(tmp_path / "takings"),
                                  expenses_source=str(tmp_path / "expenses"), files_per_batch=1)
    assert spark_rows(got) == spark_rows(q.profit_by_day(spark, str(SMALL)))


def test_live_guard_equals_the_batch_intake_however_split(spark, tmp_path):
    files = _split("movement_requests", tmp_path, 5)
    source, state = tmp_path / "arriving", str(tmp_path / "state")
    _stage(files, source, 3)
    live.live_guard(spark, str(SMALL), state_dir=state, source=str(source), files_per_batch=2)
    _stage(files, source, 5)
    streamed = live.live_guard(spark, str(SMALL), state_dir=state, source=str(source), files_per_batch=2)
    batch = q.ingest_movements(spark, str(SMALL)).select("seq", "status", "product_id", "available")
    assert spark_rows(streamed.drop("balance_after")) == spark_rows(batch)
    assert streamed.count() == streamed.select("seq").distinct().count()
    appended = spark.read.parquet(f"{state}/sink/appended")
    assert appended.count() == appended.select("id").distinct().count() == batch.where("status = 'accepted'").count()
    stored = spark.read.parquet(str(SMALL / "inventory.parquet")).select("product_id", "type", "quantity")
    left = current_stock(stored.union(appended.select(stored.columns)))
    last = max((tmp_path / "state" / "sink" / "balances").iterdir(), key=lambda p: int(p.name.split("=")[1]))
    assert spark_rows(spark.read.parquet(str(last))) == spark_rows(left)


def test_live_sales_intake_drops_copies_across_batches(spark, tmp_path):
    files = _split("sale_requests", tmp_path, 4)
    source = tmp_path / "arriving"
    _stage(files, source, 4)
    got = live.live_ingest_sales(spark, str(SMALL), source=str(source), files_per_batch=1)
    batch = q.ingest_sales(spark, str(SMALL)).drop("reason", "new_id")
    assert spark_rows(got) == spark_rows(batch)


def test_intake_rerun_with_the_same_state_applies_nothing_twice(spark, tmp_path):
    state = str(tmp_path / "movements")
    first = spark_rows(q.ingest_movements(spark, str(SMALL), state_dir=state))
    second = spark_rows(q.ingest_movements(spark, str(SMALL), state_dir=state))
    assert first == second
    appended = spark.read.parquet(f"{state}/appended")
    assert appended.count() == appended.select("id").distinct().count() == sum(1 for r in first if r[1] == "accepted")
    quarantined = spark.read.parquet(f"{state}/quarantine")
    assert quarantined.count() == sum(1 for r in first if r[1] == "rejected")


def test_bounded_replay_window_gives_the_same_intake(spark, tmp_path):
    files = _split("expense_requests", tmp_path, 3)
    source = tmp_path / "arriving"
    _stage(files, source, 3)
    got = live.live_ingest_expenses(spark, str(SMALL), source=str(source), files_per_batch=1, replay_window="3650 days")
    batch = q.ingest_expenses(spark, str(SMALL)).select("seq", "status", "description", "amount", "date")
    assert spark_rows(got) == spark_rows(batch)


def test_posting_takings_to_stock_appends_new_ids_only_when_asked(spark, tmp_path):
    target = str(tmp_path / "inventory_appends")
    q.append_posted_movements(spark, str(SMALL), target)
    appended = spark.read.parquet(target)
    posted = q.post_sales_to_stock(spark, str(SMALL))
    stored = spark.read.parquet(str(SMALL / "inventory.parquet"))
    assert appended.count() == posted.count()
    assert appended.select("id").distinct().count() == appended.count()
    assert appended.agg({"id": "min"}).first()[0] == stored.agg({"id": "max"}).first()[0] + 1
    assert set(appended.columns) == set(stored.columns)


def test_live_catalogue_edits_in_any_order_of_batches(spark, tmp_path):
    files = _split("product_changes", tmp_path, 4)
    source, state = tmp_path / "arriving", str(tmp_path / "state")
    _stage(files[::-1], source, 2)
    live.ingest_product_changes_live(spark, str(SMALL), state_dir=state, source=str(source), files_per_batch=1)
    _stage(files[::-1], source, 4)
    got = live.ingest_product_changes_live(spark, str(SMALL), state_dir=state, source=str(source), files_per_batch=1)
    assert spark_rows(got) == spark_rows(live.ingest_product_changes_live(spark, str(SMALL)))
    values = ["name", "category", "cost_price", "selling_price", "low_stock_threshold"]
    last = max((tmp_path / "state" / "catalogue").iterdir(), key=lambda p: p.stat().st_mtime)
    catalogue = spark.read.parquet(str(last))
    assert spark_rows(catalogue.select(values)) == spark_rows(q.upsert_products(spark, str(SMALL)).select(values))
    assert catalogue.count() == catalogue.select("id").distinct().count()
    invalid = max((tmp_path / "state" / "quarantine").iterdir(), key=lambda p: p.stat().st_mtime)
    assert spark.read.parquet(str(invalid)).where("reason IS NOT NULL").count() == got.where("status = 'invalid'").count()


def test_live_deletions_resume_and_count_once(spark, tmp_path):
    files = _split("product_deletions", tmp_path, 3)
    source, state = tmp_path / "arriving", str(tmp_path / "state")
    _stage(files, source, 1)
    live.ingest_product_deletions_live(spark, str(SMALL), state_dir=state, source=str(source), files_per_batch=1)
    _stage(files, source, 3)
    shutil.copy(files[0], source / "again.parquet")
    got = live.ingest_product_deletions_live(spark, str(SMALL), state_dir=state, source=str(source), files_per_batch=1)
    batch_out = str(tmp_path / "batch")
    assert spark_rows(got) == spark_rows(q.delete_products(spark, str(SMALL), out=batch_out))
    last = max((tmp_path / "state" / "tables").iterdir(), key=lambda p: p.stat().st_mtime)
    for table in ("products", "inventory", "takings"):
        assert spark_rows(spark.read.parquet(str(last / table))) == spark_rows(spark.read.parquet(f"{batch_out}/{table}"))
