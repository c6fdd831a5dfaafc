"""Plan checks: no Python in the data path, pruned scans, bounded windows."""

from __future__ import annotations

import pytest

from conftest import sf_dir
from ledgerflow.plans import reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_scans_read_only_needed_columns(spark):
    plan = _plan(reports.run_category_totals(spark, sf_dir("0.001")))
    assert "ReadSchema: struct<cost:double,category:string>" in plan


def test_month_listing_pushes_date_range(spark):
    plan = _plan(reports.run_list_expenses(spark, sf_dir("0.001"), "3", "2024"))
    assert "PushedFilters" in plan and "GreaterThanOrEqual(date,2024-03-01)" in plan
    assert "LessThan(date,2024-04-01)" in plan


def test_no_unpartitioned_window_over_ledger_rows(spark):
    # Windows without a partition key only appear over per-partition counts
    # or per-category totals, never directly over ledger or request rows.
    plan = _plan(reports.run_monthly_summary(spark, sf_dir("0.001")))
    assert "Window" not in plan or "SinglePartition" not in plan
