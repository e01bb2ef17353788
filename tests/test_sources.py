"""Typed reading of every table format, and side outputs written where the session says."""

from __future__ import annotations

import csv
import datetime as dt
from decimal import Decimal
from pathlib import Path

from ledger_tables import SMALL, spark_rows

from tillbook.schema import SCHEMAS
from tillbook.session import new_run_dir, work_root
from tillbook.sources.sinks import write_csv, write_json
from tillbook.sources.tables import load_ledger, read_table


def test_csv_and_json_read_the_same_rows_as_parquet(spark, tmp_path):
    for name in ("products", "takings", "movement_requests"):
        parquet = read_table(spark, str(SMALL), name)
        write_csv(parquet, str(tmp_path / f"{name}.csv"), null_value="\\N")
        write_json(parquet, str(tmp_path / f"{name}.json"))
        for fmt in ("csv", "json"):
            other = read_table(spark, str(tmp_path), name, fmt, null_value="\\N")
            assert other.schema == parquet.schema
            assert spark_rows(other) == spark_rows(parquet)


def test_ledger_loads_the_four_tables_with_declared_types(spark):
    ledger = load_ledger(spark, str(SMALL))
    assert dict(ledger.takings.dtypes)["total_price"] == "decimal(10,2)"
    assert dict(ledger.inventory.dtypes)["date"] == "date"
    assert ledger.products.count() > 0


def test_run_folders_sit_below_the_checkpoint_folder(spark):
    root = work_root(spark)
    a, b = new_run_dir(spark, "job"), new_run_dir(spark, "job")
    assert a.startswith(root) and b.startswith(root) and a != b


def test_date_partitioned_layout_prunes_periods(spark, tmp_path):
    import contextlib
    import io

    from tillbook.functions.periods import resolve_period
    from tillbook.operators import finance
    from tillbook.sources.sinks import write_dated_table

    takings = read_table(spark, str(SMALL), "takings")
    expenses = read_table(spark, str(SMALL), "expenses")
    products = read_table(spark, str(SMALL), "products")
    # May to August 2026 holds June and its neighbours, with fewer folders to write.
    from pyspark.sql import functions as F
    recent = F.col("date").between("2026-05-01", "2026-08-31")
    write_dated_table(takings.where(recent), str(tmp_path / "takings"))
    write_dated_table(expenses.where(recent), str(tmp_path / "expenses"))
    dated_t = read_table(spark, "", "takings", path=str(tmp_path / "takings"))
    dated_e = read_table(spark, "", "expenses", path=str(tmp_path / "expenses"))
    period = resolve_period("monthly", "2026-06")
    pruned = finance.profit_summary(dated_t, dated_e, products, period)
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        pruned.explain(mode="formatted")
    assert "PartitionFilters: [isnotnull(date" in out.getvalue()
    assert spark_rows(pruned) == spark_rows(finance.profit_summary(takings, expenses, products, period))


def test_command_line_runs_a_job_with_typed_parameters(spark, tmp_path):
    import pytest

    from tillbook.__main__ import find_job, job_arguments, main
    from tillbook.plans import queries as q

    out = str(tmp_path / "summary")
    assert main(["profit_summary", str(SMALL), "--set", "grain=daily", "--set", "key=2026-06-28", "--out", out]) == 0
    expected = q.profit_summary(spark, str(SMALL), "daily", "2026-06-28")
    assert spark_rows(spark.read.parquet(out)) == spark_rows(expected)
    assert job_arguments(find_job("recent_sales"), ["n=5"]) == {"n": 5}
    assert find_job("no_such_job") is None and find_job("read_table") is None
    with pytest.raises(SystemExit):
        job_arguments(find_job("recent_sales"), ["rows=5"])


def test_csv_keeps_quotes_backslashes_and_line_breaks(spark, tmp_path):
    texts = ['says "hi"', "back\\slash", "two\nlines, one comma", '\\"', " spaced "]
    made = [(i, t, Decimal("1.00"), dt.date(2026, 1, 1)) for i, t in enumerate(texts)]
    path = write_csv(spark.createDataFrame(made, SCHEMAS["expenses"]), str(tmp_path / "expenses.csv"))
    assert sorted(tuple(r) for r in read_table(spark, str(tmp_path), "expenses", "csv").collect()) == made
    written = [r for f in Path(path).glob("*.csv") for r in csv.reader(f.open(encoding="utf-8", newline=""))]
    assert sorted(r[1] for r in written if r[1] != "description") == sorted(texts)
