"""Approximate summaries, sampling, the forecast and the classifier, checked against exact answers."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from ledger_tables import ODD, SMALL
from tillbook.operators import classify, forecast
from tillbook.sources.tables import read_table

FOLDERS = pytest.mark.parametrize("folder", [SMALL, ODD], ids=["sf0.001", "odd"])


def test_forecast_is_the_blended_weekday_mean(spark):
    as_of = dt.date(2026, 6, 30)
    takings, inventory, products = (read_table(spark, str(SMALL), n) for n in ("takings", "inventory", "products"))
    out = forecast.demand_forecast(takings, inventory, products, as_of, horizon_days=7, weeks=4)
    assert out.count() == 7 * products.count()
    pid = takings.where(F.col("product_id").isNotNull()).groupBy("product_id").count().orderBy(F.desc("count")).first()[0]
    recent = [r for r in takings.where(F.col("product_id") == pid).collect()
              if as_of - dt.timedelta(days=27) <= r["date"] <= as_of]
    daily = sum(r["quantity"] for r in recent) / 28
    for r in out.where(F.col("product_id") == pid).collect():
        same_day = sum(x["quantity"] for x in recent if x["date"].weekday() == r["forecast_date"].weekday()) / 4
        assert r["forecast_units"] == pytest.approx(0.5 * same_day + 0.5 * daily, abs=1e-3)


def test_classifier_reaches_its_accuracy_and_respects_exact_labels(spark, tmp_path):
    requests = read_table(spark, str(SMALL.parent / "sf0.01"), "expense_requests")
    examples = classify.labelled_examples(requests)
    train_rows, holdout = classify.split_holdout(examples, str(tmp_path))
    assert holdout.count() == round(examples.count() * 0.2)
    latest_train = train_rows.agg(F.max("received_at")).first()[0]
    assert holdout.agg(F.min("received_at")).first()[0] >= latest_train
    model = classify.train(train_rows)
    labels = classify.model_labels(model)
    assert len(labels) == 5
    assert classify.accuracy(model, holdout, labels) >= 0.85
    labelled = spark.createDataFrame([(i, label) for i, label in enumerate(labels)], "id bigint, description string")
    got = {r["id"]: r["predicted_category"] for r in classify.categorise_expenses(model, labelled, labels).collect()}
    assert got == dict(enumerate(labels))


def test_reorder_plan_equals_a_plain_computation_over_the_forecast(spark):
    as_of = dt.date(2026, 6, 30)
    takings, inventory, products = (read_table(spark, str(SMALL), n) for n in ("takings", "inventory", "products"))
    rows = forecast.demand_forecast(takings, inventory, products, as_of, horizon_days=14).collect()
    plan = {r["product_id"]: r for r in forecast.reorder_plan(
        forecast.demand_forecast(takings, inventory, products, as_of, horizon_days=14)).collect()}
    by_product: dict = {}
    for r in rows:
        by_product.setdefault(r["product_id"], []).append(r)
    assert plan.keys() == by_product.keys()
    for pid, days in by_product.items():
        days.sort(key=lambda r: r["forecast_date"])
        total = sum(r["forecast_units"] for r in days)
        gap = round(total, 3) + days[0]["low_stock_threshold"] - days[0]["current_stock"]
        need = 0 if gap < 0 else math.floor(gap) + 1
        stockout = next((r["forecast_date"] for r in days if r["projected_stock"] <= 0), None)
        got = plan[pid]
        assert got["forecast_units"] == pytest.approx(total, abs=1e-2)
        assert got["reorder_quantity"] == need
        assert got["stockout_date"] == stockout
