"""Recurring expenses, on made-up rows and against plain SQL."""

from __future__ import annotations

import datetime

import pytest
from conftest import assert_same_rows, duck, sf_dir

from ledgerflow.plans import recurring


def test_series_end_at_gaps_and_run_over_new_year(spark):
    months = ["2023-11", "2023-12", "2024-01", "2024-03", "2024-04", "2024-06", "2024-07", "2024-08", "2024-09"]
    spellings = ["Gym Café", " gym café", "GYM CAFÉ\t", " Gym Café\n"]
    rows = [(2.5, f"{m}-{1 + k:02d}", "Other", spellings[k % 4]) for k, m in enumerate(months)]
    rows += [(1.0, "2023-12-31", "Other", "gym café")] * 2  # entered twice: both count
    rows += [(9.0, f"{m}-01", "Other", text) for m in months for text in (None, "  ", "gym  café" if m < "2023-12" else None)]
    rows += [(4.0, f"{m}-01", "Food", "gym café") for m in months[3:6]]
    rows = [(cost, datetime.date.fromisoformat(day), category, text) for cost, day, category, text in rows]
    ledger = spark.createDataFrame(rows, "cost double, date date, category string, description string")
    assert sorted(map(tuple, recurring.recurring_expenses(ledger).collect())) == [
        ("Other", "gym café", "2023-11", "2024-01", 3, 5, 9.5),
        ("Other", "gym café", "2024-06", "2024-09", 4, 4, 10.0),
    ]
    assert recurring.recurring_expenses(ledger, 2).count() == 4
    assert recurring.recurring_expenses(ledger.limit(0)).count() == 0


@pytest.mark.parametrize("scale", ["0.001", "0.01"])
def test_recurring_expenses_match_sql(spark, scale):
    assert_same_rows(recurring.run_recurring_expenses(spark, sf_dir(scale)), duck(sf_dir(scale), recurring.RECURRING_EXPENSES_SQL))
