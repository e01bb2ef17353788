"""Hand-derived results on small tables built by the tests, including odd rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

import rows as R
from tillbook.functions.periods import resolve_period, trend_periods
from tillbook.operators import expenses as expense_ops
from tillbook.operators import feeds, finance, guard, ingest, maintain, rankings, statements, stock, trend
from tillbook.plans import dashboard

D = dt.date
JUNE = resolve_period("monthly", "2026-06")


def _one(df):
    out = df.collect()
    assert len(out) == 1
    return out[0]


# --- periods -----------------------------------------------------------------

def test_period_ranges_and_bad_keys():
    assert resolve_period("monthly", "2024-02").start == D(2024, 2, 1)
    assert resolve_period("monthly", "2024-02").end == D(2024, 3, 1)
    assert resolve_period("yearly", "2026").end == D(2027, 1, 1)
    assert resolve_period("daily", "2024-02-29").end == D(2024, 3, 1)
    for grain, key in [("weekly", "2026-06"), ("monthly", "2026-06-28"), ("daily", "2026-02-30"), ("yearly", "26")]:
        with pytest.raises(ValueError):
            resolve_period(grain, key)
    months = [p.key for p in trend_periods(resolve_period("monthly", "2026-03"))]
    assert months == ["2025-09", "2025-10", "2025-11", "2025-12", "2026-01", "2026-02", "2026-03"]


def test_month_filter_keeps_only_its_days(spark):
    e = R.expenses(spark, [(1, "a", 1, D(2024, 1, 31)), (2, "a", 2, D(2024, 2, 1)), (3, "a", 4, D(2024, 2, 29)),
                           (4, "a", 8, D(2024, 3, 1))])
    row = _one(expense_ops.expense_breakdown(e, resolve_period("monthly", "2024-02")))
    assert row["amount"] == Decimal("6.00")


# --- profit and loss ---------------------------------------------------------

def _profit_case(spark, cost=15):
    p = R.products(spark, [(1, "bun", "bakery", cost, 35, 10)])
    t = R.takings(spark, [(1, 1, 2, 70, "cash", "general", D(2026, 6, 28)),
                          (2, None, 1, 100, "cash", "general", D(2026, 6, 28))])
    e = R.expenses(spark, [(1, "water", 20, D(2026, 6, 28))])
    return p, t, e


def test_profit_counts_productless_revenue_but_not_its_cost(spark):
    p, t, e = _profit_case(spark)
    row = _one(finance.profit_summary(t, e, p, JUNE))
    assert (row["revenue"], row["cogs"], row["expenses"], row["net_profit"]) == (
        Decimal("170.00"), Decimal("30.00"), Decimal("20.00"), Decimal("120.00"))


def test_a_cost_change_restates_past_profit(spark):
    p, t, e = _profit_case(spark, cost=20)
    assert _one(finance.profit_summary(t, e, p, JUNE))["net_profit"] == Decimal("110.00")


def test_deleting_a_product_removes_its_takings(spark):
    p, t, e = _profit_case(spark)
    inv = R.inventory(spark, [(1, 1, "IN", 5, "", D(2026, 6, 1))])
    dels = spark.createDataFrame([(1, R.RECEIVED, 1), (2, R.RECEIVED, 1), (3, R.RECEIVED, 99)],
                                 "seq bigint, received_at timestamp, product_id bigint")
    report, p2, i2, t2 = maintain.delete_products(p, inv, t, dels)
    got = sorted(tuple(r) for r in report.collect())
    assert got == [(1, True, 1, 1), (99, False, 0, 0)]
    assert i2.count() == 0 and t2.count() == 1
    row = _one(finance.profit_summary(t2, e, p2, JUNE))
    assert (row["revenue"], row["cogs"], row["net_profit"]) == (Decimal("100.00"), Decimal("0.00"), Decimal("80.00"))


def test_empty_period_gives_zeros_and_a_dash(spark):
    p, t, e = _profit_case(spark)
    may = resolve_period("monthly", "2026-05")
    row = _one(finance.profit_summary(t, e, p, may))
    assert row["revenue"] == row["cogs"] == row["expenses"] == row["net_profit"] == Decimal("0.00")
    assert tuple(_one(rankings.best_seller(t, p, may))) == ("-", 0)


def test_days_add_up_to_months_and_years(spark):
    p, t, e = _profit_case(spark)
    t = t.unionByName(R.takings(spark, [(3, 1, 1, 35, None, None, D(2026, 7, 2)),
                                        (4, 1, -1, -35, "cash", "refund", D(2025, 12, 31))]))
    days = finance.profit_by_period(t, e, p, "daily")
    months = finance.profit_by_period(t, e, p, "monthly")
    years = finance.profit_by_period(t, e, p, "yearly")
    totals = [df.agg(F.sum("revenue"), F.sum("cogs"), F.sum("expenses"), F.sum("net_profit")).first()
              for df in (days, months, years)]
    assert totals[0] == totals[1] == totals[2]


# --- rankings ----------------------------------------------------------------

def test_best_seller_merges_same_names_and_breaks_ties_by_name(spark):
    p = R.products(spark, [(1, "bun", "bakery", 1, 2, 10), (2, "bun", "bakery", 1, 2, 10), (3, "tart", "bakery", 1, 2, 10),
                           (4, "Bun", "bakery", 1, 2, 10)])
    day = D(2026, 6, 28)
    t = R.takings(spark, [(1, 1, 3, 6, "cash", "general", day), (2, 2, 3, 6, "cash", "general", day),
                          (3, 3, 5, 10, "cash", "general", day), (4, 4, 5, 10, "cash", "general", day)])
    assert tuple(_one(rankings.best_seller(t, p, JUNE))) == ("bun", 6)
    tie = R.takings(spark, [(1, 1, 5, 6, "cash", "general", day), (2, 3, 5, 10, "cash", "general", day)])
    assert tuple(_one(rankings.best_seller(tie, p, JUNE))) == ("bun", 5)
    by_name = {r["name"]: r["units"] for r in rankings.units_by_product(t, p, JUNE).collect()}
    assert by_name == {"bun": 6, "tart": 5, "Bun": 5}


# --- stock ---------------------------------------------------------------------

def test_stock_status_and_low_stock_list(spark):
    p = R.products(spark, [(i, f"p{i}", "bakery", 1, 2, 10) for i in range(1, 6)])
    inv = R.inventory(spark, [(1, 1, "IN", 11, "", D(2026, 1, 1)), (2, 2, "IN", 10, "", D(2026, 1, 1)),
                              (3, 3, "IN", 5, "", D(2026, 1, 1)), (4, 3, "OUT", 5, None, D(2026, 1, 2)),
                              (5, 4, "OUT", 1, "", D(2027, 1, 1))])
    status = {r["id"]: (r["current_stock"], r["status"]) for r in stock.catalog_with_stock(p, inv).collect()}
    assert status == {1: (11, "ok"), 2: (10, "low"), 3: (0, "out"), 4: (-1, "out"), 5: (0, "out")}
    assert sorted(r["id"] for r in stock.low_stock(p, inv).collect()) == [2, 3, 4, 5]
    assert [r["id"] for r in stock.never_stocked(p, inv).collect()] == [5]


def test_future_dated_movement_counts_now(spark):
    p = R.products(spark, [(1, "p", "bakery", 1, 2, 10)])
    inv = R.inventory(spark, [(1, 1, "IN", 50, "", D(2027, 6, 1))])
    assert _one(stock.catalog_with_stock(p, inv))["status"] == "ok"


# --- the guard -------------------------------------------------------------------

def _requests(spark, steps):
    return spark.createDataFrame([(1, i, t, q) for i, (t, q) in enumerate(steps)],
                                 "product_id bigint, seq bigint, type string, quantity int")


def test_a_refused_out_does_not_lower_the_balance(spark):
    steps = [("IN", 10), ("OUT", 15), ("OUT", 8), ("OUT", 2), ("OUT", 1)]
    out = {r["seq"]: (r["accepted"], r["available"], r["balance_after"])
           for r in guard.guard_withdrawals(_requests(spark, steps)).collect()}
    assert out == {0: (True, None, 10), 1: (False, 10, None), 2: (True, None, 2), 3: (True, None, 0),
                   4: (False, 0, None)}


def test_guard_follows_arrival_order_not_business_date(spark):
    p = R.products(spark, [(1, "p", "bakery", 1, 2, 10)])
    reqs = R.movement_requests(spark, [(1, "1", "OUT", "5", None, "2026-06-10"), (2, "1", "IN", "5", None, "2026-06-01")])
    empty = R.inventory(spark, [])
    decided = ingest.decide_movements(ingest.clean_movements(reqs, p, D(2026, 6, 30)), empty)
    got = {r["seq"]: (r["status"], r["available"]) for r in decided.collect()}
    assert got == {1: ("rejected", 0), 2: ("accepted", None)}


def test_guard_starts_from_the_stored_balance(spark):
    p = R.products(spark, [(1, "p", "bakery", 1, 2, 10)])
    inv = R.inventory(spark, [(1, 1, "IN", 7, "", D(2026, 1, 1)), (2, 1, "OUT", 2, "", D(2026, 1, 2))])
    reqs = R.movement_requests(spark, [(1, "1", "OUT", "5", None, ""), (2, "1", "OUT", "1", " x ", None)])
    decided = ingest.decide_movements(ingest.clean_movements(reqs, p, D(2026, 6, 30)), inv)
    got = {r["seq"]: (r["status"], r["available"], r["balance_after"], r["note"], r["date"]) for r in decided.collect()}
    assert got == {1: ("accepted", None, 0, "", D(2026, 6, 30)), 2: ("rejected", 0, None, "x", D(2026, 6, 30))}


def test_movement_cleaning_rules(spark):
    p = R.products(spark, [(1, "p", "bakery", 1, 2, 10)])
    reqs = R.movement_requests(spark, [
        (1, "1", "in", "3", None, None), (2, " 1", "IN", "3.7", None, None), (3, "1", "IN", "0", None, None),
        (4, "1", "IN", "-2", None, None), (5, "9", "IN", "1", None, None), (6, "abc", "IN", "1", None, None),
        (7, "1", "IN", "1", None, "2026-02-30"), (8, "1", "IN", "ten", None, "28/06/2025")])
    got = {r["seq"]: (r["reason"], r["quantity"]) for r in ingest.clean_movements(reqs, p, D(2026, 6, 30)).collect()}
    assert got[1][0] == "type is not IN or OUT"
    assert got[2] == (None, 3)
    assert got[3][0] == "quantity is below 1" and got[4][0] == "quantity is below 1"
    assert got[5][0] == "unknown product" and got[6][0] == "product_id is not a number"
    assert got[7][0] == "date is not a valid yyyy-MM-dd date"
    assert got[8][0] == "quantity is not a number; date is not a valid yyyy-MM-dd date"


# --- intakes ---------------------------------------------------------------------

def test_sale_request_rules(spark):
    p = R.products(spark, [(1, "p", "bakery", 1, 2, 10)])
    reqs = R.sale_requests(spark, [
        (1, "0", None, None, None, None, None), (2, "", None, None, None, None, None),
        (3, "-50", None, None, "2026-06-01", None, None), (4, "฿82", None, None, None, None, None),
        (5, "1,460", None, None, None, None, None), (6, " 12.345 ", "", "เค้ก", None, "1", "2"),
        (7, "100000000", None, None, None, None, None), (8, "10", None, None, None, "1", "1.5")])
    got = {r["seq"]: r for r in ingest.clean_sales(reqs, p, D(2026, 6, 30)).collect()}
    assert got[1]["reason"] == "amount is zero" and got[1]["total_price"] == Decimal("0.00")
    assert got[2]["reason"] == "amount is missing"
    assert got[3]["reason"] is None and got[3]["total_price"] == Decimal("-50.00")
    assert got[3]["payment_type"] == "เงินสด" and got[3]["sale_type"] == "ทั่วไป" and got[3]["quantity"] == 1
    assert got[4]["reason"] == got[5]["reason"] == "amount is not a plain decimal number"
    assert got[6]["reason"] is None and got[6]["total_price"] == Decimal("12.35")
    assert got[6]["payment_type"] == "" and got[6]["product_id"] == 1 and got[6]["quantity"] == 2
    assert got[7]["reason"] == "amount is out of range" and got[7]["total_price"] is None
    assert got[8]["reason"] == "quantity is not a whole number"


def test_expense_description_falls_back_to_the_category(spark):
    reqs = R.expense_requests(spark, [(1, "ค่าน้ำ", "   ", "10", None), (2, "ค่าน้ำ", " meter ", "10", None),
                                      (3, None, None, "10", None), (4, "ค่าไฟ", None, "n/a", None)])
    got = {r["seq"]: (r["description"], r["reason"]) for r in ingest.clean_expenses(reqs, D(2026, 6, 30)).collect()}
    assert got == {1: ("ค่าน้ำ", None), 2: ("meter", None), 3: (None, "no description or category"),
                   4: ("ค่าไฟ", "amount is not a plain decimal number")}


def test_new_ids_follow_seq_above_the_largest_id(spark):
    existing = spark.createDataFrame([(7,), (100,)], "id bigint")
    rows = spark.createDataFrame([(30,), (10,), (20,)], "seq bigint")
    got = {r["seq"]: r["new_id"] for r in ingest.assign_ids(rows, existing).collect()}
    assert got == {10: 101, 20: 102, 30: 103}


def test_catalogue_edits(spark):
    p = R.products(spark, [(1, "bun", "bakery", 5, 10, 10), (2, "tart", "bakery", 5, 10, 10)])
    changes = R.product_changes(spark, [
        (1, "1", " bun ", None, "6", "x", "0"), (2, "1", "big bun", "ของหวาน", "7.005", "12", None),
        (3, None, "new", None, "1", "2", ""), (4, "99", "ghost", None, "1", "1", "1"), (5, "", "  ", None, "1", "1", "1"),
        (6, "abc", "junk", None, "1", "1", "1"), (7, " ", "another", None, "1", "1", "12.5")])
    catalogue, not_found, invalid = maintain.apply_product_changes(p, ingest.clean_product_changes(changes))
    got = {r["id"]: tuple(r)[1:] for r in catalogue.collect()}
    assert got[1] == ("big bun", "ของหวาน", Decimal("7.01"), Decimal("12.00"), 10)
    assert got[2] == ("tart", "bakery", Decimal("5.00"), Decimal("10.00"), 10)
    assert got[3] == ("new", "เบเกอรี่", Decimal("1.00"), Decimal("2.00"), 10)
    assert got[4] == ("another", "เบเกอรี่", Decimal("1.00"), Decimal("1.00"), 12)
    assert len(got) == 4
    assert sorted(r["seq"] for r in not_found.collect()) == [4, 6]
    assert [r["seq"] for r in invalid.collect()] == [5]


def test_zero_threshold_stays_zero(spark):
    p = R.products(spark, [(1, "bun", "bakery", 5, 10, 10)])
    changes = R.product_changes(spark, [(1, "1", "bun", None, "1", "2", "0")])
    catalogue, _, _ = maintain.apply_product_changes(p, ingest.clean_product_changes(changes))
    assert _one(catalogue)["low_stock_threshold"] == 0


def test_expense_deletion_reports_found_ids(spark):
    e = R.expenses(spark, [(1, "a", 1, D(2026, 1, 1)), (2, "b", 2, D(2026, 1, 1))])
    dels = spark.createDataFrame([(1, R.RECEIVED, 2), (2, R.RECEIVED, 2), (3, R.RECEIVED, 5)],
                                 "seq bigint, received_at timestamp, expense_id bigint")
    report, remaining = maintain.delete_expenses(e, dels)
    assert sorted(tuple(r) for r in report.collect()) == [(2, True), (5, False)]
    assert [r["id"] for r in remaining.collect()] == [1]


def test_posting_sales_makes_one_out_per_named_taking(spark):
    t = R.takings(spark, [(1, 1, 2, 70, "cash", "general", D(2026, 6, 28)), (2, None, 1, 100, "cash", "general", D(2026, 6, 28))])
    posted = maintain.sales_to_movements(t).collect()
    assert [tuple(r) for r in posted] == [(1, 1, "OUT", 2, D(2026, 6, 28))]
    inv = R.inventory(spark, [(40, 1, "IN", 9, "", D(2026, 1, 1))])
    rows = maintain.movements_for_ledger(maintain.sales_to_movements(t), inv).collect()
    assert [(r["id"], r["type"], r["quantity"]) for r in rows] == [(41, "OUT", 2)]


# --- shares and breakdowns ---------------------------------------------------------

@pytest.mark.parametrize("amounts, shares", [((29, 171), [14, 86]), ((1, 1, 1), [33, 33, 33]), ((5, -5), [0, 0])])
def test_whole_number_shares(spark, amounts, shares):
    e = R.expenses(spark, [(i, f"label{i}", a, D(2026, 6, 1)) for i, a in enumerate(amounts)])
    got = [r["share_pct"] for r in expense_ops.expense_breakdown(e, JUNE).orderBy("label").collect()]
    assert got == shares


# --- feeds and statements -------------------------------------------------------------

def test_recent_means_highest_id(spark):
    e = R.expenses(spark, [(i, "x", i, D(2026, 1, 1) + dt.timedelta(days=100 - i)) for i in range(1, 61)]
                   + [(1000, "oldest", 1, D(2020, 1, 1))])
    got = feeds.recent_expenses(e).orderBy("rank").collect()
    assert len(got) == 50 and got[0]["id"] == 1000 and got[0]["rank"] == 1


def test_thai_statement_formats(spark):
    e = R.expenses(spark, [(1, "a", "1234.50", D(2026, 6, 28)), (2, "b", "-5205", D(2026, 1, 5)),
                           (3, "c", "0.1", D(2000, 12, 31))])
    got = {r["id"]: (r["amount_text"], r["date_text"]) for r in statements.expense_statement(e).collect()}
    assert got == {1: ("฿1,234.5", "28 มิ.ย. 69"), 2: ("฿-5,205", "5 ม.ค. 69"), 3: ("฿0.1", "31 ธ.ค. 43")}
    p = R.products(spark, [(1, "bun", "bakery", 1, 2, 10)])
    inv = R.inventory(spark, [(1, 1, "OUT", 3, None, D(2026, 6, 28)), (2, 1, "IN", -2, "lot", D(2026, 6, 28))])
    moves = {r["id"]: (r["quantity_text"], r["note_text"]) for r in statements.movement_statement(inv, p).collect()}
    assert moves == {1: ("-3", "—"), 2: ("+-2", "lot")}


def test_trend_uses_true_totals_and_fanout_reproduces_the_inflation(spark):
    day = D(2026, 6, 28)
    t = R.takings(spark, [(i, None, 1, a, "cash", "general", day) for i, a in enumerate([350, 280, 550, 175])])
    e = R.expenses(spark, [(1, "supplies", 950, day), (2, "salary", 5000, day)])
    period = resolve_period("daily", "2026-06-30")
    true = {r["label"]: (r["revenue"], r["expenses"]) for r in trend.trend(t, e, period).collect()}
    fan = {r["label"]: (r["revenue"], r["expenses"]) for r in trend.trend_fanout(t, e, period).collect()}
    assert list(true) == [f"2026-06-{d}" for d in range(24, 31)]
    assert true["2026-06-28"] == (Decimal("1355.00"), Decimal("5950.00"))
    assert fan["2026-06-28"] == (Decimal("2710.00"), Decimal("23800.00"))
    assert true["2026-06-27"] == fan["2026-06-27"] == (Decimal("0.00"), Decimal("0.00"))


def test_dashboard_of_empty_tables(spark):
    p, inv, t, e = (R.products(spark, []), R.inventory(spark, []), R.takings(spark, []), R.expenses(spark, []))
    row = _one(dashboard.dashboard_report(p, inv, t, e, resolve_period("daily", "2026-06-30")))
    assert row["today"]["revenue"] == Decimal("0.00") and tuple(row["today"]["best_seller"]) == ("-", 0)
    assert row["low_stock"] == [] and row["expense_breakdown"] == []
    assert len(row["weekly_chart"]) == 7 and all(pt["revenue"] == Decimal("0.00") for pt in row["weekly_chart"])


def test_references_split_into_ok_and_orphans(spark):
    p = R.products(spark, [(1, "bun", "bakery", 1, 2, 10)])
    inv = R.inventory(spark, [(1, 1, "IN", 5, "", D(2026, 1, 1)), (2, 9, "IN", 5, "", D(2026, 1, 1))])
    ok, orphans = ingest.check_references(inv, p)
    assert [r["id"] for r in ok.collect()] == [1] and [r["id"] for r in orphans.collect()] == [2]
    t = R.takings(spark, [(1, None, 1, 10, None, None, D(2026, 1, 1)), (2, 9, 1, 10, None, None, D(2026, 1, 1))])
    ok, orphans = ingest.check_references(t, p, nullable=True)
    assert [r["id"] for r in ok.collect()] == [1] and [r["id"] for r in orphans.collect()] == [2]


def test_single_figures_agree_with_the_summary(spark):
    p, t, e = _profit_case(spark)
    assert _one(finance.revenue(t, JUNE))["revenue"] == Decimal("170.00")
    assert _one(finance.expense_total(e, JUNE))["expenses"] == Decimal("20.00")
    assert _one(finance.cogs(t, p, JUNE))["cogs"] == Decimal("30.00")
    assert _one(finance.cogs(t, p, resolve_period("yearly", "2020")))["cogs"] == Decimal("0.00")


def test_trend_captions_name_weekdays_months_and_years(spark):
    t, e = R.takings(spark, []), R.expenses(spark, [])
    days = [r["caption"] for r in trend.trend_with_captions(t, e, resolve_period("daily", "2026-06-30")).collect()]
    assert days == ["พ.", "พฤ.", "ศ.", "ส.", "อา.", "จ.", "อ."]
    months = [r["caption"] for r in trend.trend_with_captions(t, e, resolve_period("monthly", "2026-01")).collect()]
    assert months == ["ก.ค.", "ส.ค.", "ก.ย.", "ต.ค.", "พ.ย.", "ธ.ค.", "ม.ค."]
    years = [r["caption"] for r in trend.trend_with_captions(t, e, resolve_period("yearly", "2026")).collect()]
    assert years == [str(y) for y in range(2020, 2027)]


def test_integrity_check_flags_each_rule(spark, tmp_path):
    from pyspark.sql import types as T

    from tillbook.operators import audits
    from tillbook.schema import EXPENSES, INVENTORY, PRODUCTS, TAKINGS

    def loose(schema):
        return T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])

    PRODUCTS, INVENTORY, TAKINGS, EXPENSES = (loose(x) for x in (PRODUCTS, INVENTORY, TAKINGS, EXPENSES))
    # Made-up rows that break one declared rule each.
    long_name = "x" * 256
    p = spark.createDataFrame([(1, "bun", "bakery", R.money(1), R.money(2), 10),
                               (1, "bun again", "bakery", R.money(1), R.money(2), 10),
                               (2, long_name, "bakery", R.money(1), R.money(2), 10),
                               (3, None, "bakery", R.money(1), R.money(2), 10)], PRODUCTS)
    inv = spark.createDataFrame([(10, 1, "in", 5, None, D(2026, 1, 1)), (11, 99, "OUT", 1, "", D(2026, 1, 1)),
                                 (12, 1, "IN", 1, None, D(2026, 1, 1))], INVENTORY)
    t = spark.createDataFrame([(20, None, 1, R.money(5), "p" * 51, None, D(2026, 1, 1)),
                               (21, 98, 1, R.money(5), None, None, D(2026, 1, 1)),
                               (22, 1, 1, None, None, None, D(2026, 1, 1))], TAKINGS)
    e = spark.createDataFrame([(30, "water", R.money(1), None)], EXPENSES)
    got = {tuple(r) for r in audits.ledger_integrity_check(
        {"products": p, "inventory": inv, "takings": t, "expenses": e}).collect()}
    assert got == {("products", 1, "duplicate_id"), ("products", 2, "too_long"), ("products", 3, "missing_value"),
                   ("inventory", 10, "bad_type"), ("inventory", 11, "unknown_product"),
                   ("takings", 20, "too_long"), ("takings", 21, "unknown_product"), ("takings", 22, "missing_value"),
                   ("expenses", 30, "missing_value")}
    from ledger_tables import duck

    for name, df in {"products": p, "inventory": inv, "takings": t, "expenses": e}.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    assert {tuple(r) for r in duck(tmp_path).execute(audits.LEDGER_INTEGRITY_CHECK_SQL).fetchall()} == got


def test_row_validation_splits_ok_and_rejected_with_reasons(spark):
    from pyspark.sql import types as T

    from tillbook.operators import audits
    from tillbook.schema import INVENTORY

    loose = T.StructType([T.StructField(f.name, f.dataType, True) for f in INVENTORY.fields])
    # Made-up movement rows, most of them broken on purpose.
    rows = spark.createDataFrame([(1, 1, "IN", 5, None, D(2026, 1, 1)), (2, 1, "in", 5, None, D(2026, 1, 1)),
                                  (3, None, "OUT", 1, "", D(2026, 1, 1)), (4, 1, "OUT", 1, "", D(2026, 1, 1)),
                                  (4, 1, "OUT", 2, "", D(2026, 1, 1)), (5, 1, "X" * 11, 1, "", None)], loose)
    ok, rejected = audits.validate_rows(rows, "inventory")
    assert [r["id"] for r in ok.collect()] == [1]
    why = sorted((r["id"], r["reason"]) for r in rejected.collect())
    assert why == [(2, "type is not IN or OUT"), (3, "product_id is missing"), (4, "id is repeated"),
                   (4, "id is repeated"),
                   (5, "date is missing; type is not IN or OUT; type is longer than 10 characters")]
