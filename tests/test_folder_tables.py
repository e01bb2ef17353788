"""Streaming jobs read tables that are folders of part files, single files, or empty."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from ledger_tables import SMALL, spark_rows

from tillbook.streaming import jobs as live

JOBS = [live.live_stock, live.live_profit_by_day, live.live_best_seller_by_day, live.live_expense_breakdown_by_month,
        live.live_ingest_sales, live.live_ingest_expenses, live.live_guard]
TABLES = ["products", "inventory", "takings", "expenses", "sale_requests", "expense_requests", "movement_requests"]


@pytest.fixture(scope="module")
def folders(tmp_path_factory):
    parts, empty = tmp_path_factory.mktemp("parts"), tmp_path_factory.mktemp("empty")
    for name in TABLES:
        table = pq.read_table(SMALL / f"{name}.parquet")
        (parts / f"{name}.parquet").mkdir()
        half = table.num_rows // 2
        pq.write_table(table.slice(0, half), parts / f"{name}.parquet" / "part-0.parquet")
        pq.write_table(table.slice(half), parts / f"{name}.parquet" / "part-1.parquet")
        pq.write_table(table.slice(0, 0), empty / f"{name}.parquet")
    return str(parts), str(empty)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_part_files_give_what_one_file_gives(spark, folders, job):
    assert spark_rows(job(spark, folders[0])) == spark_rows(job(spark, str(SMALL)))


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_empty_tables_give_no_rows(spark, folders, job):
    assert job(spark, folders[1]).collect() == []
