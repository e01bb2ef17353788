"""Each job equals its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

from string import Template

import pytest

from ledger_tables import ODD, SMALL, duck, spark_rows, sql_rows
from tillbook.functions.periods import resolve_period
from tillbook.operators import (audits, expenses, feeds, finance, guard, history, ingest, maintain, rankings, statements, stock,
                                trend, validate)
from tillbook.plans import closing, dashboard, loading
from tillbook.plans import queries as q
from tillbook.streaming import jobs as live
from tillbook.vocabulary import PAYMENT_TYPES

MONTH = "CAST(date_trunc('month', date) AS DATE)"


def _period(sql: str, grain: str = q.DEFAULT_GRAIN, key: str = q.DEFAULT_MONTH) -> str:
    p = resolve_period(grain, key)
    return Template(sql).substitute(start=p.start.isoformat(), end=p.end.isoformat())


def _trend(sql: str, grain: str, key: str) -> str:
    return Template(sql).substitute(trend.trend_sql_params(resolve_period(grain, key)))


def _dashboard() -> str:
    p = resolve_period(q.DEFAULT_GRAIN, q.DEFAULT_MONTH)
    t = trend.trend_sql_params(p)
    return Template(dashboard.DASHBOARD_REPORT_SQL).substitute(
        start=p.start.isoformat(), end=p.end.isoformat(), tfirst=t["first"], tlast=t["last"], tend=t["end"],
        unit=t["unit"], fmt=t["fmt"])


CASES = {
    "profit_summary": (q.profit_summary, _period(finance.PROFIT_SUMMARY_SQL)),
    "profit_by_day": (q.profit_by_day, Template(finance.PROFIT_BY_PERIOD_SQL).substitute(period="date", key="day")),
    "profit_by_month": (q.profit_by_month, Template(finance.PROFIT_BY_PERIOD_SQL).substitute(period=MONTH, key="month_start")),
    "profit_by_year": (q.profit_by_year, Template(finance.PROFIT_BY_PERIOD_SQL).substitute(
        period="CAST(year(date) AS INTEGER)", key="year")),
    "ytd_profit_by_month": (q.ytd_profit_by_month, finance.YTD_PROFIT_BY_MONTH_SQL),
    "year_over_year_revenue": (q.year_over_year_revenue, finance.YEAR_OVER_YEAR_REVENUE_SQL),
    "payment_mix_by_month": (q.payment_mix_by_month, Template(finance.REVENUE_MIX_BY_MONTH_SQL).substitute(column="payment_type")),
    "sale_type_mix_by_month": (q.sale_type_mix_by_month, Template(finance.REVENUE_MIX_BY_MONTH_SQL).substitute(column="sale_type")),
    "category_margin_by_month": (q.category_margin_by_month, finance.CATEGORY_MARGIN_BY_MONTH_SQL),
    "product_margin_by_month": (q.product_margin_by_month, finance.PRODUCT_MARGIN_BY_MONTH_SQL),
    "costed_sales": (q.costed_sales, finance.COSTED_SALES_SQL),
    "off_price_takings": (q.off_price_takings, finance.OFF_PRICE_TAKINGS_SQL),
    "cash_position_by_day": (q.cash_position_by_day, Template(finance.CASH_POSITION_BY_DAY_SQL).substitute(
        cash=PAYMENT_TYPES[0], transfer=PAYMENT_TYPES[1])),
    "refunds_by_month": (q.refunds_by_month, finance.REFUNDS_BY_MONTH_SQL),
    "best_seller": (q.best_seller, _period(rankings.BEST_SELLER_SQL)),
    "best_seller_by_month": (q.best_seller_by_month, rankings.BEST_SELLER_BY_MONTH_SQL),
    "units_by_product": (q.units_by_product, _period(rankings.UNITS_BY_PRODUCT_SQL)),
    "dormant_products": (q.dormant_products, Template(rankings.DORMANT_PRODUCTS_SQL).substitute(as_of=q.DEFAULT_AS_OF, days=90)),
    "expense_breakdown": (q.expense_breakdown, _period(expenses.EXPENSE_BREAKDOWN_SQL)),
    "expense_breakdown_by_month": (q.expense_breakdown_by_month, expenses.EXPENSE_BREAKDOWN_BY_MONTH_SQL),
    "trend_daily": (q.trend_daily, _trend(trend.TREND_SQL, "daily", q.DEFAULT_DAY)),
    "trend_monthly": (q.trend_monthly, _trend(trend.TREND_SQL, "monthly", q.DEFAULT_MONTH)),
    "trend_yearly": (q.trend_yearly, _trend(trend.TREND_SQL, "yearly", q.DEFAULT_YEAR)),
    "trend_fanout": (q.trend_fanout, _trend(trend.TREND_FANOUT_SQL, "daily", q.DEFAULT_DAY)),
    "stock_balance": (q.stock_balance, stock.STOCK_BALANCE_SQL),
    "catalog_with_stock": (q.catalog_with_stock, stock.CATALOG_WITH_STOCK_SQL),
    "low_stock_alerts": (q.low_stock_alerts, stock.LOW_STOCK_ALERTS_SQL),
    "stock_valuation": (q.stock_valuation, stock.STOCK_VALUATION_SQL),
    "stock_by_category": (q.stock_by_category, stock.STOCK_BY_CATEGORY_SQL),
    "never_stocked_products": (q.never_stocked_products, stock.NEVER_STOCKED_PRODUCTS_SQL),
    "daily_stock_history": (q.daily_stock_history, stock.DAILY_STOCK_HISTORY_SQL),
    "first_negative_stock": (q.first_negative_stock, stock.FIRST_NEGATIVE_STOCK_SQL),
    "sales_vs_movements_by_month": (q.sales_vs_movements_by_month, stock.SALES_VS_MOVEMENTS_BY_MONTH_SQL),
    "movement_log": (q.movement_log, feeds.MOVEMENT_LOG_SQL),
    "sales_log": (q.sales_log, feeds.SALES_LOG_SQL),
    "recent_movements": (q.recent_movements, Template(feeds.RECENT_MOVEMENTS_SQL).substitute(n=50)),
    "recent_sales": (q.recent_sales, Template(feeds.RECENT_SALES_SQL).substitute(n=50)),
    "recent_expenses": (q.recent_expenses, Template(feeds.RECENT_EXPENSES_SQL).substitute(n=50)),
    "backdated_entries": (q.backdated_entries, audits.BACKDATED_ENTRIES_SQL),
    "future_dated_entries": (q.future_dated_entries, Template(audits.FUTURE_DATED_ENTRIES_SQL).substitute(as_of=q.DEFAULT_AS_OF)),
    "duplicate_takings": (q.duplicate_takings, audits.DUPLICATE_TAKINGS_SQL),
    "product_name_duplicates": (q.product_name_duplicates, audits.PRODUCT_NAME_DUPLICATES_SQL),
    "expense_label_variants": (q.expense_label_variants, audits.EXPENSE_LABEL_VARIANTS_SQL),
    "ledger_integrity_check": (q.ledger_integrity_check, audits.LEDGER_INTEGRITY_CHECK_SQL),
    "intake_replay_report": (q.intake_replay_report, audits.INTAKE_REPLAY_REPORT_SQL),
    "sales_statement_th": (q.sales_statement_th, statements.SALES_STATEMENT_SQL),
    "expense_statement_th": (q.expense_statement_th, statements.EXPENSE_STATEMENT_SQL),
    "movement_statement_th": (q.movement_statement_th, statements.MOVEMENT_STATEMENT_SQL),
    "dashboard_report": (q.dashboard_report, _dashboard()),
    "dashboard_by_month": (q.dashboard_by_month, dashboard.DASHBOARD_BY_MONTH_SQL),
    "ledger_guard_audit": (q.ledger_guard_audit, guard.LEDGER_GUARD_AUDIT_SQL),
    "ingest_movements": (q.ingest_movements, Template(ingest.INGEST_MOVEMENTS_SQL).substitute(today=q.DEFAULT_AS_OF)),
    "ingest_sales": (q.ingest_sales, Template(ingest.INGEST_SALES_SQL).substitute(today=q.DEFAULT_AS_OF)),
    "ingest_expenses": (q.ingest_expenses, Template(ingest.INGEST_EXPENSES_SQL).substitute(today=q.DEFAULT_AS_OF)),
    "upsert_products": (q.upsert_products, Template(ingest.UPSERT_PRODUCTS_SQL).substitute()),
    "delete_products": (q.delete_products, maintain.DELETE_PRODUCTS_SQL),
    "delete_expenses": (q.delete_expenses, maintain.DELETE_EXPENSES_SQL),
    "post_sales_to_stock": (q.post_sales_to_stock, maintain.POST_SALES_TO_STOCK_SQL),
    "profit_at_past_cost_by_month": (q.profit_at_past_cost_by_month, history.PROFIT_AT_PAST_COST_SQL),
    "repair_ledger": (q.repair_ledger, history.REPAIR_LEDGER_SQL),
    "stock_on_hand_by_lot": (q.stock_on_hand_by_lot, Template(stock.STOCK_ON_HAND_BY_LOT_SQL).substitute(as_of=q.DEFAULT_AS_OF)),
    "validate_requests": (q.validate_requests, validate.VALIDATE_REQUESTS_SQL),
    "load_requests": (q.load_requests, loading.LOAD_REQUESTS_SQL),
    "close_books": (q.close_books, Template(closing.CLOSE_BOOKS_SQL).substitute(today=q.DEFAULT_AS_OF)),
    "ingest_product_changes_live": (live.ingest_product_changes_live, maintain.PRODUCT_CHANGE_DECISIONS_SQL),
    "ingest_product_deletions_live": (live.ingest_product_deletions_live, maintain.DELETE_PRODUCTS_SQL),
    "live_stock": (live.live_stock, "SELECT id, name, low_stock_threshold, current_stock, status FROM ("
                   + stock.CATALOG_WITH_STOCK_SQL + ") s"),
    "live_profit_by_day": (live.live_profit_by_day, Template(finance.PROFIT_BY_PERIOD_SQL).substitute(period="date", key="day")),
    "live_best_seller_by_day": (live.live_best_seller_by_day, rankings.BEST_SELLER_BY_DAY_SQL),
    "live_expense_breakdown_by_month": (live.live_expense_breakdown_by_month, expenses.EXPENSE_BREAKDOWN_BY_MONTH_SQL),
}


@pytest.mark.parametrize("folder", [SMALL, ODD], ids=["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_equals_reference_sql(spark, folder, name):
    job, sql = CASES[name]
    df = job(spark, str(folder))
    columns, expected = sql_rows(duck(folder), sql)
    assert df.columns == columns
    assert spark_rows(df) == expected
