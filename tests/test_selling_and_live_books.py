"""Selling from stock, live books, replayed requests and half-published runs."""

from __future__ import annotations

import random
from collections import Counter
from string import Template

import pandas as pd
import pyarrow.parquet as pq
import pytest
from ledger_tables import ODD, SMALL, duck, spark_rows, sql_rows
from pyspark.sql import functions as F

from tillbook.plans import intake, selling
from tillbook.plans import queries as q
from tillbook.streaming import books, replays
from tillbook.streaming import jobs as live


@pytest.mark.parametrize("folder", [SMALL, ODD])
@pytest.mark.parametrize("job, sql", [(q.sell_from_stock, selling.SELL_FROM_STOCK_SQL), (live.live_books, books.LIVE_BOOKS_SQL)])
def test_jobs_equal_their_reference_sql(spark, folder, job, sql):
    got = job(spark, str(folder), today="2026-12-31")
    columns, want = sql_rows(duck(folder), Template(sql).substitute(today="2026-12-31"))
    assert got.columns == columns
    assert spark_rows(got) == want


def test_selling_again_applies_nothing_twice(spark, tmp_path):
    state = str(tmp_path / "state")
    first = spark_rows(q.sell_from_stock(spark, str(SMALL), state_dir=state))
    tables = {t: spark_rows(intake.appended_rows(spark, state, t)) for t in ("takings", "inventory")}
    assert spark_rows(q.sell_from_stock(spark, str(SMALL), state_dir=state)) == first
    assert {t: spark_rows(intake.appended_rows(spark, state, t)) for t in tables} == tables
    accepted = Counter(r[0] for r in first if r[2] == "accepted")
    assert len(tables["takings"]) == accepted["sale_requests"]
    sold = spark.read.parquet(f"{state}/decisions").where("table_name = 'sale_requests' AND status = 'accepted' AND product_id IS NOT NULL")
    assert len(tables["inventory"]) == accepted["movement_requests"] + sold.count()


def test_live_books_resume_and_drop_late_copies(spark, tmp_path):
    requests = pq.read_table(SMALL / "sale_requests.parquet").sort_by("seq")
    half, source, state = requests.num_rows // 2, tmp_path / "arriving", str(tmp_path / "state")
    source.mkdir()
    # The last requests come first, and all of the first delivery comes again with the rest.
    pq.write_table(requests.slice(half), source / "a.parquet")
    live.live_books(spark, str(SMALL), state_dir=state, sales_source=str(source), files_per_batch=1)
    pq.write_table(requests, source / "b.parquet")
    got = live.live_books(spark, str(SMALL), state_dir=state, sales_source=str(source), files_per_batch=1)
    assert spark_rows(got) == spark_rows(live.live_books(spark, str(SMALL)))


def test_first_deliveries_over_many_batches():
    class State:  # what a stream passes to the function
        exists, kept = False, None
        get = property(lambda self: self.kept)

        def update(self, value):
            self.exists, self.kept = True, value

    r, state, seen, got = random.Random(4), State(), set(), []
    for _ in range(30):
        seqs = [r.choice([65536, 65537, 131071, *range(70000, 70040)]) for _ in range(r.randint(1, 12))]
        seen |= set(seqs)
        for rows in replays.first_deliveries((1,), iter([pd.DataFrame({"seq": seqs, "_block": 1})]), state):
            got += rows["seq"].tolist()
    assert sorted(got) == sorted(seen)


def test_readers_see_whole_runs_only(spark, tmp_path):
    state, rows = str(tmp_path), spark.range(3).withColumn("seq", F.col("id"))
    intake.publish_rows(spark, state, 1, {"appended": (rows, ["id"]), "quarantine": (rows, ["seq"])})
    during = []

    class Outputs(dict):
        def items(self):
            for item in super().items():
                yield item
                during.append(intake.appended_rows(spark, state).count())

    more = Outputs(appended=(rows.withColumn("id", F.col("id") + 10), ["id"]), quarantine=(rows, ["seq"]))
    intake.publish_rows(spark, state, 2, more)
    assert during == [3, 3]
    assert intake.appended_rows(spark, state).count() == 6
    intake.publish_rows(spark, state, 2, dict(more))  # publishing again adds nothing
    assert intake.appended_rows(spark, state).count() == 6
