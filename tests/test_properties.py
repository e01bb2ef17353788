"""Property tests: distributed operators agree with plain Python versions on random input."""

from __future__ import annotations

import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tillbook.operators import guard
from tillbook.operators.sequence import with_previous, with_row_numbers

REQUESTS = st.lists(
    st.tuples(st.integers(1, 4), st.sampled_from(["IN", "OUT"]), st.integers(-3, 12)),
    min_size=1, max_size=60)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def python_guard(requests, opening):
    balance = dict(opening)
    out = {}
    for seq, (product, kind, qty) in enumerate(requests):
        b = balance.get(product, 0)
        if kind == "IN":
            balance[product] = b + qty
            out[seq] = (True, None, b + qty)
        elif qty <= b:
            balance[product] = b - qty
            out[seq] = (True, None, b - qty)
        else:
            out[seq] = (False, b, None)
    return out


@pytest.mark.parametrize("rows_per_range", [1000, 4])
@SETTINGS
@given(requests=REQUESTS, opening=st.dictionaries(st.integers(1, 4), st.integers(-5, 20), max_size=4))
def test_guard_equals_a_sequential_fold(spark, rows_per_range, requests, opening):
    df = spark.createDataFrame([(p, s, k, q) for s, (p, k, q) in enumerate(requests)],
                               "product_id bigint, seq bigint, type string, quantity int")
    open_df = spark.createDataFrame(list(opening.items()) or [(99, 0)], "product_id bigint, balance bigint")
    got = {r["seq"]: (r["accepted"], r["available"], r["balance_after"])
           for r in guard.guard_withdrawals(df, open_df, rows_per_range=rows_per_range).collect()}
    assert got == python_guard(requests, opening)


def test_ranges_without_a_refusal_are_single_steps_of_the_fold(spark, monkeypatch):
    requests = [(1, "IN" if s % 2 == 0 else "OUT", 2) for s in range(400)] + [(1, "OUT", 50), (1, "IN", 1)]
    df = spark.createDataFrame([(p, s, k, q) for s, (p, k, q) in enumerate(requests)],
                               "product_id bigint, seq bigint, type string, quantity int")
    folded, fold = [], guard._fold
    monkeypatch.setattr(guard, "_fold", lambda rows, *rest: folded.append(rows) or fold(rows, *rest))
    got = {r["seq"]: (r["accepted"], r["available"], r["balance_after"])
           for r in guard.guard_withdrawals(df, rows_per_range=20).collect()}
    assert got == python_guard(requests, {})
    assert sum(rows.count() for rows in folded) < 60


def test_busy_products_with_many_refusals_settle_in_few_rounds(spark, monkeypatch):
    r = random.Random(3)
    requests = [(r.choice([1, 1, 1, 2]), r.choice(["IN", "OUT", "OUT"]), r.randint(1, 6)) for _ in range(6000)]
    df = spark.createDataFrame([(p, s, k, q) for s, (p, k, q) in enumerate(requests)],
                               "product_id bigint, seq bigint, type string, quantity int")
    replayed, fold = [], guard._fold
    monkeypatch.setattr(guard, "_fold", lambda rows, *rest: replayed.append((rows, rest)) or fold(rows, *rest))
    got = {x["seq"]: (x["accepted"], x["available"], x["balance_after"])
           for x in guard.guard_withdrawals(df, rows_per_range=400).collect()}
    assert got == python_guard(requests, {})
    assert sum(not accepted for accepted, _, _ in got.values()) > 500
    in_ranges = [rows for rows, rest in replayed if len(rest) > 4]
    # One for each round, and one for the decisions: where requests are refused, a wrong guess is soon forgotten.
    assert len(in_ranges) <= 5
    assert max(rows.groupBy("product_id", "_bucket").count().agg({"count": "max"}).first()[0] for rows in in_ranges) < 800


@SETTINGS
@given(ids=st.lists(st.integers(0, 10_000), min_size=1, max_size=80, unique=True),
       per_bucket=st.integers(1, 10))
def test_bucketed_previous_row_equals_sorted_lag(spark, ids, per_bucket):
    df = spark.createDataFrame([(i, i % 7) for i in ids], "id bigint, v int")
    got = {r["id"]: (r["prev"]["id"] if r["prev"] else None) for r in
           with_previous(df, "id", ["v"], rows_per_bucket=per_bucket).collect()}
    ordered = sorted(ids)
    assert got == {i: (ordered[k - 1] if k else None) for k, i in enumerate(ordered)}


@SETTINGS
@given(keys=st.lists(st.tuples(st.integers(0, 50), st.integers(0, 1000)), min_size=1, max_size=80, unique=True),
       per_bucket=st.integers(1, 10))
def test_bucketed_row_numbers_equal_a_global_sort(spark, keys, per_bucket):
    df = spark.createDataFrame(keys, "t bigint, seq bigint")
    got = {(r["t"], r["seq"]): r["n"] for r in with_row_numbers(df, ["t", "seq"], "n", 5, per_bucket).collect()}
    assert got == {k: 5 + i for i, k in enumerate(sorted(keys))}


JVM_REPLAY_SQL = """
SELECT product_id, r.id, r.available FROM (
  SELECT product_id, explode(aggregate(
           array_sort(collect_list(struct(id, type, CAST(quantity AS BIGINT) AS quantity))),
           named_struct('bal', CAST(0 AS BIGINT), 'refused', CAST(array() AS ARRAY<STRUCT<id: BIGINT, available: BIGINT>>)),
           (acc, m) -> CASE
             WHEN m.type = 'IN' THEN named_struct('bal', acc.bal + m.quantity, 'refused', acc.refused)
             WHEN m.type = 'OUT' AND m.quantity <= acc.bal THEN named_struct('bal', acc.bal - m.quantity, 'refused', acc.refused)
             WHEN m.type = 'OUT' THEN named_struct('bal', acc.bal, 'refused',
                  concat(acc.refused, array(named_struct('id', m.id, 'available', acc.bal))))
             ELSE acc END).refused) AS r
  FROM movements GROUP BY product_id)
"""


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_guard_replay_equals_a_sql_fold(spark, folder):
    from ledger_tables import DATA_DIR
    from tillbook.sources.tables import read_table

    inventory = read_table(spark, str(DATA_DIR / folder), "inventory")
    inventory.createOrReplaceTempView("movements")
    expected = {(r["product_id"], r["id"], r["available"]) for r in spark.sql(JVM_REPLAY_SQL).collect()}
    replayed = guard.refused_withdrawals(guard.replay_ledger(inventory))
    assert {(r["product_id"], r["id"], r["available"]) for r in replayed.collect()} == expected
