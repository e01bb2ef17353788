"""Runnable jobs: each reads the tables it needs from a folder and returns its result.

Every function takes ``(spark, folder, ...)``; the remaining parameters have
defaults so a job can be started with the folder alone.  Reporting defaults
name a fixed period so repeated runs are reproducible; pass ``grain``/``key``
(or ``today``/``as_of``) for another one.  Jobs with side outputs (new table
versions, quarantines, statements, models) write them below the folder given
as ``out``, ``state_dir`` or ``model_dir``, or else below a fresh folder under
``spark.checkpoint.dir`` (see :mod:`tillbook.session`).
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.periods import resolve_period
from tillbook.operators import audits, classify, feeds, finance, forecast, guard, history, maintain, rankings
from tillbook.operators import expenses as expense_ops
from tillbook.operators import statements, stock, trend, validate
from tillbook.operators.ingest import clean_product_changes, distinct_requests
from tillbook.plans import closing, dashboard, intake, loading, selling
from tillbook.session import new_run_dir
from tillbook.sources.sinks import write_csv, write_json, write_table
from tillbook.sources.tables import read_table

#: Default reporting period of the single-period jobs.
DEFAULT_GRAIN = "monthly"
DEFAULT_MONTH = "2026-06"
DEFAULT_DAY = "2026-06-30"
DEFAULT_YEAR = "2026"
#: Default as-of date of the audits and the date that blank request dates take.
DEFAULT_AS_OF = "2026-12-31"


def _date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def _tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, n) for n in names]


def _ledger_facts(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {n: read_table(spark, folder, n) for n in ("inventory", "takings", "expenses")}


# --- profit and loss -------------------------------------------------------

def profit_summary(spark: SparkSession, folder: str, grain: str = DEFAULT_GRAIN, key: str = DEFAULT_MONTH) -> DataFrame:
    """Profit and loss of one calendar day, month or year (one row)."""
    period = resolve_period(grain, key)
    takings, expenses, products = _tables(spark, folder, "takings", "expenses", "products")
    return finance.profit_summary(takings, expenses, products, period)


def _profit_by(spark: SparkSession, folder: str, grain: str) -> DataFrame:
    takings, expenses, products = _tables(spark, folder, "takings", "expenses", "products")
    return finance.profit_by_period(takings, expenses, products, grain)


def profit_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Profit and loss of every day with a taking or an expense."""
    return _profit_by(spark, folder, "daily").withColumnRenamed("period_start", "day")


def profit_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Profit and loss of every month with a taking or an expense."""
    return _profit_by(spark, folder, "monthly").withColumnRenamed("period_start", "month_start")


def profit_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Profit and loss of every calendar year with a taking or an expense (mistyped years included)."""
    out = _profit_by(spark, folder, "yearly")
    return out.select(F.year("period_start").alias("year"), "revenue", "cogs", "expenses", "net_profit")


def ytd_profit_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly profit and loss with the running year-to-date net profit."""
    takings, expenses, products = _tables(spark, folder, "takings", "expenses", "products")
    return finance.ytd_profit_by_month(takings, expenses, products)


def year_over_year_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Each month's revenue beside the same month a year earlier."""
    return finance.year_over_year_revenue(read_table(spark, folder, "takings"))


def payment_mix_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and entry counts by stored payment type per month."""
    return finance.revenue_mix_by_month(read_table(spark, folder, "takings"), "payment_type")


def sale_type_mix_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and entry counts by stored sale type per month."""
    return finance.revenue_mix_by_month(read_table(spark, folder, "takings"), "sale_type")


def category_margin_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly units, revenue, cost of goods and gross margin per product category."""
    takings, products = _tables(spark, folder, "takings", "products")
    return finance.category_margin_by_month(takings, products)


def product_margin_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly units, revenue, cost of goods and gross margin per product."""
    takings, products = _tables(spark, folder, "takings", "products")
    return finance.product_margin_by_month(takings, products)


def costed_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Each taking of a known product with its line cost at the current cost price."""
    takings, products = _tables(spark, folder, "takings", "products")
    return finance.costed_sales(takings, products)


def off_price_takings(spark: SparkSession, folder: str) -> DataFrame:
    """Takings whose total differs from quantity x current selling price."""
    takings, products = _tables(spark, folder, "takings", "products")
    return finance.off_price_takings(takings, products)


def profit_at_past_cost_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly profit and loss with goods at the cost in force when they were sold, beside the restated cost."""
    takings, expenses, products, changes = _tables(spark, folder, "takings", "expenses", "products", "product_changes")
    return history.profit_at_past_cost(takings, expenses, products, clean_product_changes(distinct_requests(changes)))


def product_price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each product's prices over time, with the units and revenue at each, to see what price changes did to sales."""
    products, changes, takings = _tables(spark, folder, "products", "product_changes", "takings")
    return history.price_history(products, clean_product_changes(distinct_requests(changes)), takings)


def repair_ledger(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Correct Buddhist-era dates, drop takings entered twice, and show what that does to each month's profit and loss.

    Writes the repaired ``takings``, ``expenses`` and ``inventory``, and ``repairs``: one row per corrected date (with
    the stored one) and per dropped taking (with all it held).
    """
    target = out or new_run_dir(spark, "repair_ledger")
    products, *stored = _tables(spark, folder, "products", "takings", "expenses", "inventory")
    marked = write_table(history.mark_repeats(history.with_common_era(stored[0])), f"{target}/marked_takings")
    takings = spark.read.parquet(marked)
    expenses, inventory = history.with_common_era(stored[1]), history.with_common_era(stored[2])
    write_table(takings.where("NOT repeated").select(stored[0].columns), f"{target}/takings")
    write_table(expenses.select(stored[1].columns), f"{target}/expenses")
    write_table(inventory.select(stored[2].columns), f"{target}/inventory")
    repairs = takings.where("repeated").withColumn("repair", F.lit("dropped")).withColumn("table_name", F.lit("takings")).drop("repeated")
    for name, rows in [("takings", takings.where("NOT repeated")), ("expenses", expenses), ("inventory", inventory)]:
        dated = rows.where("date != stored_date").select(F.lit(name).alias("table_name"), "id", F.lit("date").alias("repair"),
                                                         "stored_date", "date")
        repairs = repairs.unionByName(dated, allowMissingColumns=True)
    write_table(repairs, f"{target}/repairs")
    after = spark.read.parquet(f"{target}/takings"), spark.read.parquet(f"{target}/expenses")
    return history.profit_before_and_after((stored[0], stored[1]), after, products)


# --- rankings and breakdowns ----------------------------------------------

def best_seller(spark: SparkSession, folder: str, grain: str = DEFAULT_GRAIN, key: str = DEFAULT_MONTH) -> DataFrame:
    """The product name with the most units in one period, or ('-', 0)."""
    takings, products = _tables(spark, folder, "takings", "products")
    return rankings.best_seller(takings, products, resolve_period(grain, key))


def best_seller_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """The best-selling product name of every month."""
    takings, products = _tables(spark, folder, "takings", "products")
    return rankings.best_seller_by_period(takings, products, "monthly", "month_start")


def units_by_product(spark: SparkSession, folder: str, grain: str = DEFAULT_GRAIN, key: str = DEFAULT_MONTH) -> DataFrame:
    """Units sold per exact product name in one period."""
    takings, products = _tables(spark, folder, "takings", "products")
    return rankings.units_by_product(takings, products, resolve_period(grain, key))


def expense_breakdown(spark: SparkSession, folder: str, grain: str = DEFAULT_GRAIN, key: str = DEFAULT_MONTH) -> DataFrame:
    """One period's expenses by exact description with whole-number shares."""
    return expense_ops.expense_breakdown(read_table(spark, folder, "expenses"), resolve_period(grain, key))


def expense_breakdown_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Every month's expenses by exact description with shares of the month."""
    return expense_ops.expense_breakdown_by_period(read_table(spark, folder, "expenses"), "monthly", "month_start")


# --- trends ----------------------------------------------------------------

def _trend(spark: SparkSession, folder: str, grain: str, key: str) -> DataFrame:
    takings, expenses = _tables(spark, folder, "takings", "expenses")
    return trend.trend(takings, expenses, resolve_period(grain, key))


def trend_daily(spark: SparkSession, folder: str, key: str = DEFAULT_DAY) -> DataFrame:
    """Revenue and expenses of the selected day and the six before."""
    return _trend(spark, folder, "daily", key)


def trend_monthly(spark: SparkSession, folder: str, key: str = DEFAULT_MONTH) -> DataFrame:
    """Revenue and expenses of the selected month and the six before."""
    return _trend(spark, folder, "monthly", key)


def trend_yearly(spark: SparkSession, folder: str, key: str = DEFAULT_YEAR) -> DataFrame:
    """Revenue and expenses of the selected year and the six before."""
    return _trend(spark, folder, "yearly", key)


def trend_fanout(spark: SparkSession, folder: str, grain: str = "daily", key: str = DEFAULT_DAY) -> DataFrame:
    """The inflated seven-period figures of a raw calendar join, for reconciling old reports."""
    takings, expenses = _tables(spark, folder, "takings", "expenses")
    return trend.trend_fanout(takings, expenses, resolve_period(grain, key))


# --- stock -----------------------------------------------------------------

def stock_balance(spark: SparkSession, folder: str) -> DataFrame:
    """All-time stock in, out and balance per product in the ledger."""
    return stock.stock_balance(read_table(spark, folder, "inventory"))


def catalog_with_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Every product with its current stock and status."""
    products, inventory = _tables(spark, folder, "products", "inventory")
    return stock.catalog_with_stock(products, inventory)


def low_stock_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Products at or below their low-stock threshold, including never-stocked ones."""
    products, inventory = _tables(spark, folder, "products", "inventory")
    return stock.low_stock(products, inventory)


def stock_valuation(spark: SparkSession, folder: str) -> DataFrame:
    """Each product's stock valued at its current cost price."""
    products, inventory = _tables(spark, folder, "products", "inventory")
    return stock.stock_valuation(products, inventory)


def stock_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Stock, value and out/low counts per product category."""
    products, inventory = _tables(spark, folder, "products", "inventory")
    return stock.stock_by_category(products, inventory)


def never_stocked_products(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue products without any stock movement."""
    products, inventory = _tables(spark, folder, "products", "inventory")
    return stock.never_stocked(products, inventory)


def daily_stock_history(spark: SparkSession, folder: str) -> DataFrame:
    """End-of-day stock per product for each date it moved."""
    return stock.daily_stock_history(read_table(spark, folder, "inventory"))


def first_negative_stock(spark: SparkSession, folder: str) -> DataFrame:
    """The first date each product's end-of-day stock went below zero."""
    return stock.first_negative_stock(read_table(spark, folder, "inventory"))


def sales_vs_movements_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Units sold against units booked out per product and month."""
    takings, inventory = _tables(spark, folder, "takings", "inventory")
    return stock.sales_vs_movements_by_month(takings, inventory)


def stock_on_hand_by_lot(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Which receipts the stock on hand still comes from, and how old they are on ``as_of``."""
    return stock.stock_on_hand_by_lot(read_table(spark, folder, "inventory"), _date(as_of))


# --- logs and feeds ----------------------------------------------------------

def movement_log(spark: SparkSession, folder: str) -> DataFrame:
    """The full movement log with product name and category."""
    inventory, products = _tables(spark, folder, "inventory", "products")
    return feeds.movement_log(inventory, products)


def sales_log(spark: SparkSession, folder: str) -> DataFrame:
    """The full takings log with product name or '-'."""
    takings, products = _tables(spark, folder, "takings", "products")
    return feeds.sales_log(takings, products)


def recent_movements(spark: SparkSession, folder: str, n: int = feeds.RECENT_ROWS) -> DataFrame:
    """The latest movements by entry order."""
    inventory, products = _tables(spark, folder, "inventory", "products")
    return feeds.recent_movements(inventory, products, n)


def recent_sales(spark: SparkSession, folder: str, n: int = feeds.RECENT_ROWS) -> DataFrame:
    """The latest takings by entry order."""
    takings, products = _tables(spark, folder, "takings", "products")
    return feeds.recent_sales(takings, products, n)


def recent_expenses(spark: SparkSession, folder: str, n: int = feeds.RECENT_ROWS) -> DataFrame:
    """The latest expenses by entry order."""
    return feeds.recent_expenses(read_table(spark, folder, "expenses"), n)


# --- audits ----------------------------------------------------------------

def backdated_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger rows dated earlier than the row entered just before them."""
    return audits.backdated_entries(_ledger_facts(spark, folder))


def future_dated_entries(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Ledger rows dated after ``as_of``."""
    return audits.future_dated_entries(_ledger_facts(spark, folder), _date(as_of))


def duplicate_takings(spark: SparkSession, folder: str) -> DataFrame:
    """Takings repeating the entry made just before them."""
    return audits.duplicate_takings(read_table(spark, folder, "takings"))


def product_name_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Products whose names match after Unicode, white-space and case normalisation."""
    return audits.product_name_duplicates(read_table(spark, folder, "products"))


def expense_label_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Expense descriptions spelled differently that match after normalisation."""
    return audits.expense_label_variants(read_table(spark, folder, "expenses"))


def ledger_integrity_check(spark: SparkSession, folder: str) -> DataFrame:
    """Every violation of the stored tables' declared rules."""
    return audits.ledger_integrity_check(
        {n: read_table(spark, folder, n) for n in ("products", "inventory", "takings", "expenses")})


def intake_replay_report(spark: SparkSession, folder: str) -> DataFrame:
    """Requests delivered more than once in each intake."""
    names = ("movement_requests", "sale_requests", "expense_requests", "product_changes",
             "product_deletions", "expense_deletions")
    return audits.intake_replay_report({n: read_table(spark, folder, n) for n in names})


# --- statements ------------------------------------------------------------

def sales_statement_th(spark: SparkSession, folder: str) -> DataFrame:
    """The whole takings log as a printable Thai statement."""
    takings, products = _tables(spark, folder, "takings", "products")
    return _write_statement(spark, statements.sales_statement(takings, products), "sales_statement_th")


def expense_statement_th(spark: SparkSession, folder: str) -> DataFrame:
    """The whole expense log as a printable Thai statement."""
    return _write_statement(spark, statements.expense_statement(read_table(spark, folder, "expenses")),
                            "expense_statement_th")


def movement_statement_th(spark: SparkSession, folder: str) -> DataFrame:
    """The whole movement log as a printable Thai statement."""
    inventory, products = _tables(spark, folder, "inventory", "products")
    return _write_statement(spark, statements.movement_statement(inventory, products), "movement_statement_th")


def _write_statement(spark: SparkSession, statement: DataFrame, job: str) -> DataFrame:
    """Compute the statement once; the printable file and the result both come from what was written."""
    target = new_run_dir(spark, job)
    rows = spark.read.parquet(write_table(statement, f"{target}/rows"))
    write_csv(rows, f"{target}/statement.csv")
    return rows


# --- reports ---------------------------------------------------------------

def dashboard_report(spark: SparkSession, folder: str, grain: str = DEFAULT_GRAIN, key: str = DEFAULT_MONTH,
                     out: str | None = None) -> DataFrame:
    """The dashboard of one period as one nested row, also written as one JSON document.

    The period is resolved (and a bad grain or key rejected) before any job runs.
    """
    period = resolve_period(grain, key)
    products, inventory, takings, expenses = _tables(spark, folder, "products", "inventory", "takings", "expenses")
    report = dashboard.dashboard_report(products, inventory, takings, expenses, period)
    path = write_json(report, out or f"{new_run_dir(spark, 'dashboard_report')}/report.json", single_file=True)
    return spark.read.schema(report.schema).json(path)


def dashboard_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard figures of every month, with the full expense breakdown."""
    products, takings, expenses = _tables(spark, folder, "products", "takings", "expenses")
    return dashboard.dashboard_by_month(products, takings, expenses)


def dormant_products(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF, days: int = 90) -> DataFrame:
    """Products without a taking in the ``days`` days up to ``as_of``."""
    products, takings = _tables(spark, folder, "products", "takings")
    return rankings.dormant_products(products, takings, _date(as_of), days)


def demand_forecast(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF, horizon_days: int = 14) -> DataFrame:
    """Daily units per product forecast for the ``horizon_days`` after ``as_of``, with projected stock."""
    takings, inventory, products = _tables(spark, folder, "takings", "inventory", "products")
    return forecast.demand_forecast(takings, inventory, products, _date(as_of), horizon_days)


# --- approximate summaries and sampling -------------------------------------

def stock_reorder_plan(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF, horizon_days: int = 14) -> DataFrame:
    """What to reorder per product so the forecast horizon after ``as_of`` ends above its threshold."""
    return forecast.reorder_plan(demand_forecast(spark, folder, as_of, horizon_days))


def cash_position_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Running cash per day from takings by payment type minus expenses."""
    return finance.cash_position_by_day(*_tables(spark, folder, "takings", "expenses"))


def refunds_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Refund entries and amounts per month beside gross sales."""
    return finance.refunds_by_month(read_table(spark, folder, "takings"))


# --- learning ----------------------------------------------------------------

def expense_category_model(spark: SparkSession, folder: str, model_dir: str | None = None) -> DataFrame:
    """Train the description-to-category model, save it with its held-out accuracy, and categorise every expense."""
    requests, expenses = _tables(spark, folder, "expense_requests", "expenses")
    target = model_dir or new_run_dir(spark, "expense_category_model")
    examples = classify.labelled_examples(requests)
    train_rows, holdout = classify.split_holdout(examples, target)
    model = classify.train(train_rows)
    labels = classify.model_labels(model)
    held_out_accuracy = classify.accuracy(model, holdout, labels)
    model.write().overwrite().save(f"{target}/model")
    metrics = spark.range(1).select(F.lit(held_out_accuracy).alias("holdout_accuracy"),
                                    F.lit(holdout.count()).alias("holdout_rows"))
    write_json(metrics, f"{target}/metrics.json", single_file=True)
    return classify.categorise_expenses(model, expenses, labels)


# --- the guard and the intakes ----------------------------------------------

def ledger_guard_audit(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Replay the movement ledger under the no-overdraw rule; list refused OUTs, write closing balances."""
    target = out or new_run_dir(spark, "ledger_guard_audit")
    # The replay is the expensive step: run it once into a table, then derive both outputs.
    write_table(guard.replay_ledger(read_table(spark, folder, "inventory")), f"{target}/replay")
    replayed = spark.read.parquet(f"{target}/replay")
    write_table(guard.closing_balances(replayed), f"{target}/closing_balances")
    return guard.refused_withdrawals(replayed)


def ingest_movements(spark: SparkSession, folder: str, today: str = DEFAULT_AS_OF,
                     state_dir: str | None = None) -> DataFrame:
    """Apply the movement intake: clean, validate, guard in arrival order, append or quarantine."""
    return intake.ingest_movements(spark, folder, _date(today), state_dir)


def ingest_sales(spark: SparkSession, folder: str, today: str = DEFAULT_AS_OF, state_dir: str | None = None) -> DataFrame:
    """Record the takings intake: validate, fill defaults, append or quarantine."""
    return intake.ingest_sales(spark, folder, _date(today), state_dir)


def ingest_expenses(spark: SparkSession, folder: str, today: str = DEFAULT_AS_OF,
                    state_dir: str | None = None) -> DataFrame:
    """Record the expense intake: derive descriptions, validate, append or quarantine."""
    return intake.ingest_expenses(spark, folder, _date(today), state_dir)


def sell_from_stock(spark: SparkSession, folder: str, today: str = DEFAULT_AS_OF, state_dir: str | None = None) -> DataFrame:
    """Record takings and movements in one order of receipt, each sale taking its units out of stock at once."""
    return selling.sell_from_stock(spark, folder, _date(today), state_dir)


def validate_requests(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Check untyped requests field by field before a bulk load, and list every fault.

    Per intake, ``sound/<table>`` gets the sound requests as typed rows, ``quarantine/<table>`` the others as they came,
    with all their problems.
    """
    target, faults = out or new_run_dir(spark, "validate_requests"), []
    for table in validate.FIELDS:
        checked = validate.with_problems(distinct_requests(read_table(spark, folder, table)), table)
        rows = spark.read.parquet(write_table(checked, f"{target}/checked/{table}"))
        sound = F.size("problems") == 0
        write_table(validate.typed_requests(rows.where(sound), table), f"{target}/sound/{table}")
        held = spark.read.parquet(write_table(rows.where(~sound), f"{target}/quarantine/{table}"))
        faults.append(held.select(F.lit(table).alias("table_name"), "seq", F.inline("problems")))
    return reduce(DataFrame.unionByName, faults)


def load_requests(spark: SparkSession, folder: str, today: str = DEFAULT_AS_OF, out: str | None = None) -> DataFrame:
    """Load sound movement, sales and expense requests in bulk, without the stock guard, and count the others by fault."""
    return loading.load_requests(spark, folder, _date(today), out or new_run_dir(spark, "load_requests"))


def close_books(spark: SparkSession, folder: str, today: str = DEFAULT_AS_OF, state_dir: str | None = None) -> DataFrame:
    """Apply all six intakes to the stored tables and return the monthly profit and loss of the resulting books."""
    return closing.close_books(spark, folder, _date(today), state_dir)


# --- catalogue and deletions -------------------------------------------------

def upsert_products(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Apply catalogue edits; write the new catalogue, unknown ids and invalid edits to a new location."""
    changes, products = _tables(spark, folder, "product_changes", "products")
    catalogue, not_found, invalid = maintain.apply_product_changes(products, clean_product_changes(distinct_requests(changes)))
    target = out or new_run_dir(spark, "upsert_products")
    write_table(not_found, f"{target}/not_found")
    write_table(invalid, f"{target}/quarantine")
    write_table(catalogue, f"{target}/products")
    return spark.read.parquet(f"{target}/products")


def delete_products(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Delete requested products with their movements and takings; write the three new tables."""
    deletions, products, inventory, takings = _tables(spark, folder, "product_deletions", "products", "inventory",
                                                      "takings")
    report, new_products, new_inventory, new_takings = maintain.delete_products(products, inventory, takings, deletions)
    target = out or new_run_dir(spark, "delete_products")
    write_table(new_products, f"{target}/products")
    write_table(new_inventory, f"{target}/inventory")
    write_table(new_takings, f"{target}/takings")
    write_table(report, f"{target}/report")
    return spark.read.parquet(f"{target}/report")


def delete_expenses(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Delete requested expenses by id; write the new expenses table."""
    deletions, expenses = _tables(spark, folder, "expense_deletions", "expenses")
    report, remaining = maintain.delete_expenses(expenses, deletions)
    target = out or new_run_dir(spark, "delete_expenses")
    write_table(remaining, f"{target}/expenses")
    write_table(report, f"{target}/report")
    return spark.read.parquet(f"{target}/report")


def post_sales_to_stock(spark: SparkSession, folder: str) -> DataFrame:
    """One OUT movement per taking that names a product (see :func:`append_posted_movements`)."""
    return maintain.sales_to_movements(read_table(spark, folder, "takings"))


def append_posted_movements(spark: SparkSession, folder: str, target: str) -> str:
    """The separate, opt-in step: append the posted movements to the inventory at ``target`` with new ids."""
    takings, inventory = _tables(spark, folder, "takings", "inventory")
    rows = maintain.movements_for_ledger(maintain.sales_to_movements(takings), inventory)
    rows.write.mode("append").parquet(target)
    return target
