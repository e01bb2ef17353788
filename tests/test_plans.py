"""Physical-plan properties: filters reach the scan, columns are pruned, Python runs only where needed."""

from __future__ import annotations

import contextlib
import io
import re

from ledger_tables import SMALL
from tillbook.plans import queries as q

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_period_filter_is_pushed_into_the_scan(spark):
    text = plan(q.profit_summary(spark, str(SMALL), "monthly", "2026-06"))
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date,2026-06-01), LessThan(date,2026-07-01)]" in text
    assert "PartitionFilters" not in text or "date" not in text.split("PartitionFilters")[1].split("\n")[0]


def test_scans_read_only_the_needed_columns(spark):
    text = plan(q.stock_balance(spark, str(SMALL)))
    assert "ReadSchema: struct<product_id:bigint,type:string,quantity:int>" in text


def test_relational_jobs_stay_in_the_jvm(spark):
    for job in (q.profit_by_month, q.best_seller_by_month, q.dashboard_by_month, q.catalog_with_stock,
                q.backdated_entries, q.sales_statement_th, q.expense_breakdown_by_month):
        text = plan(job(spark, str(SMALL)))
        assert not any(node in text for node in PYTHON_NODES), job.__name__


def test_aggregates_are_partial_before_the_shuffle(spark):
    text = plan(q.profit_by_day(spark, str(SMALL)))
    assert "partial_sum" in text


def test_guard_is_one_python_pass_without_a_join_back(spark):
    from tillbook.operators import guard
    from tillbook.sources.tables import read_table

    text = plan(guard.replay_ledger(read_table(spark, str(SMALL), "inventory")))
    nodes = re.findall(r"^\(\d+\) (\w+)", text, re.M)
    assert nodes.count("MapInPandas") == 1 and nodes.count("Exchange") == 1
    assert not any("Join" in n for n in nodes)


def test_dashboard_reads_takings_and_expenses_once(spark):
    from tillbook.functions.periods import resolve_period
    from tillbook.plans import dashboard
    from tillbook.sources.tables import read_table

    tables = [read_table(spark, str(SMALL), name) for name in ("products", "inventory", "takings", "expenses")]
    text = plan(dashboard.dashboard_report(*tables, resolve_period("monthly", "2026-06")))
    scans = re.findall(r"^Location: .*/(\w+)\.parquet", text, re.M)
    assert scans.count("takings") == scans.count("expenses") == 1
