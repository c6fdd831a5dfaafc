"""Reports compared with plain SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck, sf_dir
from ledgerflow import schema as S
from ledgerflow.plans import reports, requests, tables

CASES = [
    (reports.run_category_totals, reports.CATEGORY_TOTALS_SQL),
    (reports.run_monthly_total, reports.MONTHLY_TOTAL_SQL),
    (reports.run_monthly_category_totals, reports.MONTHLY_CATEGORY_TOTALS_SQL),
    (reports.run_monthly_summary, reports.MONTHLY_SUMMARY_SQL),
    (reports.run_category_share, reports.CATEGORY_SHARE_SQL),
    (reports.run_category_share_all_time, reports.CATEGORY_SHARE_ALL_TIME_SQL),
    (reports.run_period_key, reports.PERIOD_KEY_SQL),
    (reports.run_period_label, reports.PERIOD_LABEL_SQL),
    (reports.run_display_projection, reports.DISPLAY_PROJECTION_SQL),
    (reports.run_list_expenses, reports.LEDGER_ROWS_SQL),
    (reports.run_filter_description, reports.GROCERIES_COSTS_SQL),
    (reports.run_filter_cost, reports.COSTS_BELOW_1000_SQL),
    (reports.run_count_where, reports.REPEATED_ENTRY_COUNT_SQL),
    (reports.run_duplicate_expense_groups, reports.DUPLICATE_GROUPS_SQL),
    (reports.run_month_dashboard, reports.MARCH_2024_FOOD_DASHBOARD_SQL),
    (tables.run_ledger_create, reports.LEDGER_ROWS_SQL),
    (tables.run_ledger_write, reports.LEDGER_ROWS_SQL),
    (tables.run_delete_where, reports.WITHOUT_GROCERIES_SQL),
    (requests.run_get_expense_requests, requests.LOOKUP_ANSWERS_SQL),
    (requests.run_delete_expense_requests, requests.DELETE_OUTCOMES_SQL),
    (requests.run_ledger_after_deletes, requests.LEDGER_AFTER_DELETES_SQL),
]


@pytest.mark.parametrize("scale", ["0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, job, sql, scale):
    root = sf_dir(scale) if scale != "odd" else sf_dir("0.001").rsplit("/", 1)[0] + "/odd"
    assert_same_rows(job(spark, root), duck(root, sql))


def test_list_expenses_filters(spark):
    root = sf_dir("0.01")
    ledger = requests.snapshot(spark, root)
    for month, year, cat, sql in [
        ("3", "2024", None, "date >= DATE '2024-03-01' AND date < DATE '2024-04-01'"),
        ("12", "2023", None, "date >= DATE '2023-12-01' AND date < DATE '2024-01-01'"),
        (None, None, "Food", "category = 'Food'"),
        (" 3 ", "2024", "Food", "category = 'Food' AND date >= DATE '2024-03-01' AND date < DATE '2024-04-01'"),
        ("3", None, "All", "TRUE"),
        ("13", "2024", None, "FALSE"),
        ("3", "24", None, "FALSE"),
        ("3", "2024", "food", "FALSE"),
    ]:
        got = reports.list_expenses(ledger, month, year, cat)
        assert_same_rows(got, duck(root, f"{reports.LEDGER_ROWS_SQL} WHERE {sql}"))
    with pytest.raises(ValueError):
        reports.list_expenses(ledger, "abc", "2024")


def test_month_filter_reaches_the_stored_table(spark, tmp_path):
    stored = tables.store_checked(spark, requests.snapshot(spark, sf_dir("0.01")), str(tmp_path))[0]
    plan = reports.list_expenses(stored, "3", "2024")._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(date,2024-03-01)" in plan and "LessThan(date,2024-04-01)" in plan


def test_empty_month_total_and_summary(spark):
    ledger = requests.snapshot(spark, sf_dir("0.001"))
    assert reports.month_total(ledger, 1999, 5).collect()[0]["total_cost"] == 0.0
    rows = reports.month_summary(ledger, 1999, 5).collect()
    assert [(r.category, r.total_text) for r in rows] == [("TOTAL", "$0.00")]


def test_shares_add_up(spark):
    shares = reports.category_share(requests.snapshot(spark, sf_dir("0.01")))
    sums = shares.groupBy("year", "month").agg(F.sum("percent").alias("p")).collect()
    assert all(abs(r.p - 100.0) < 1e-6 for r in sums)


def test_currency_text_rounds_half_up(spark):
    df = spark.createDataFrame([(2.675,), (0.5,), (1234.5,), (99999999.99,), (0.005,)], "x double")
    from ledgerflow.functions import money
    got = [r[0] for r in df.select(money.currency_text(F.col("x"))).collect()]
    assert got == ["$2.68", "$0.50", "$1234.50", "$99999999.99", "$0.01"]


def test_very_large_and_small_costs_add_up(spark):
    # Made-up costs far from real ones.
    costs = spark.createDataFrame([(1, 4e-13, "Food"), (2, 1e27, "Food"), (3, 0.25, "Gas")], "id long, cost double, category string")
    ledger = costs.select("id", "cost", F.lit("2024-03-09").cast("date").alias("date"), "category", F.lit("x").alias("description"))
    assert [r.total_text for r in reports.monthly_summary(ledger).collect()] == [f"${10**27}.00", "$0.25", f"${10**27}.25"]
    assert reports.summary_documents(ledger).first().overall_total == 1e27


def test_ledger_table_rules(spark):
    import datetime as dt
    from ledgerflow.sources import ledger as L

    d = dt.date(2025, 1, 1)
    # Made-up ledger rows, each breaking at most one table rule.
    rows = [
        (1, 5.0, d, "Food", None), (2, 1e19, d, "Food", ""), (3, float("nan"), d, "Food", "x"),
        (4, 0.0, d, "Food", "x"), (5, 5.0, d, "food", "x"), (6, 5.0, d, "Food", "x"),
        (6, 6.0, d, "Food", "y"), (7, float("inf"), d, "Gas", None), (None, 1.0, d, "Gas", None),
        (8, 0.001, d, "Rent/Mortgage", " Groceries "), (9, 99999999.99, d, "Other", "Café"),
    ]
    df = spark.createDataFrame(rows, "id long, cost double, date date, category string, description string")
    got = {(r.id, r.cost if r.cost == r.cost else "nan"): r.reason for r in L.check_rules(df).collect()}
    assert got == {
        (1, 5.0): None, (2, 1e19): None, (3, "nan"): "invalid_cost", (4, 0.0): "cost_not_positive",
        (5, 5.0): "invalid_category", (6, 5.0): "repeated_id", (6, 6.0): "repeated_id",
        (7, float("inf")): "invalid_cost", (None, 1.0): "missing_required", (8, 0.001): None,
        (9, 99999999.99): None,
    }


def test_duplicate_groups_are_formed_in_small_partitions(spark, capsys):
    """Rows are dealt out before they are grouped, and copies in different partitions still meet."""
    day = datetime.date(2024, 3, 1)
    rows = [(k, 5.0 + k % 50, day, "Food", None if k % 2 else "Lunch") for k in range(100, 300)] + [(1, 1.0, day, "Food", "Once")]
    groups = reports.duplicate_expense_groups(spark.createDataFrame(rows, S.LEDGER_SCHEMA).coalesce(1))
    groups.explain()
    assert "REPARTITION_BY_NUM" in capsys.readouterr().out
    found = {r.cost: (r.n, r.min_id, r.max_id) for r in groups.collect()}
    assert found == {5.0 + k: (4, 100 + k, 250 + k) for k in range(50)}
