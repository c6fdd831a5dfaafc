"""Expense history, quarantine, suggestions and yearly comparison against plain Python."""

from __future__ import annotations

import collections
import datetime as dt
import math

from conftest import assert_same_rows, duck, sf_dir
from ledgerflow.functions import money
from ledgerflow.plans import reports, requests, suggestions, tables
from pyspark.sql import functions as F

CATEGORIES = ["Rent/Mortgage", "Utilities", "Gas", "Food", "Entertainment", "Savings", "Insurance", "Other"]


def test_quarantine_has_the_first_broken_rule(spark):
    root = sf_dir("0.01")
    lines = spark.read.parquet(f"{root}/ledger_snapshot_raw.parquet").collect()
    ids = collections.Counter(x.id for x in lines)

    def reason(x):
        if None in (x.id, x.cost, x.date, x.category):
            return "missing_required"
        if not math.isfinite(x.cost):
            return "invalid_cost"
        if x.cost <= 0:
            return "cost_not_positive"
        if x.category not in CATEGORIES:
            return "invalid_category"
        return "repeated_id" if ids[x.id] > 1 else None

    want = {x.line: reason(x) for x in lines if reason(x)}
    got = tables.run_ledger_rule_rejects(spark, root)
    assert got.columns == ["line", "id", "cost", "date", "category", "description", "reason"]
    rows = got.collect()
    assert len(rows) == len(want) and {x.line: x.reason for x in rows} == want


def test_suggestions(spark):
    """Requests and ledger rows made up for the test."""
    ledger = spark.createDataFrame(
        [(k, 1.0, dt.date(2024, 1, 1), c, d) for k, (c, d) in enumerate([("Gas", "fuel")] * 3 + [("Food", "fuel"), ("Food", "Tea"), ("Food", None)] * 2)],
        "id long, cost double, date date, category string, description string",
    )
    sent = [('" FOOD\\u00a0"', "fuel", "Food"), ('"rent / mortgage"', "x", "Rent/Mortgage"), ('"Car"', "fuel", "Gas"),
            ('5', " TEA", "Food"), ('"?"', "unknown", "Food"), ('["Gas"]', "fuel", "Gas")]
    refused = spark.createDataFrame([(k, f'{{"category": {c}}}', d) for k, (c, d, _) in enumerate(sent)], "seq long, body string, description string")
    got = {x.seq: x for x in suggestions.category_suggestions(refused, ledger).collect()}
    assert [got[k].suggested_category for k in range(len(sent))] == [s[2] for s in sent]
    assert got[3].sent_category == "5" and got[5].sent_category == '["Gas"]'
    assert {x.suggested_category for x in suggestions.category_suggestions(refused, ledger.limit(0)).collect()} == {"Food", "Rent/Mortgage", "Other"}


def test_suggestions_cover_every_refused_category(spark):
    root = sf_dir("0.001")
    rows = suggestions.run_category_suggestions(spark, root).collect()
    refused = requests.run_rejected_posts(spark, root).where("reason = 'invalid_category'").collect()
    assert {x.seq for x in rows} == {x.seq for x in refused} and len(rows) == len(refused)
    assert all(x.suggested_category in CATEGORIES for x in rows)


def test_spending_vs_usual(spark):
    root = sf_dir("0.01")
    assert_same_rows(reports.run_spending_vs_usual(spark, root), duck(root, reports.SPENDING_VS_USUAL_SQL))


def test_totals_of_tiny_and_huge_costs(spark):
    costs = spark.createDataFrame([("a", 4e-13), ("b", 1e27), ("b", 12.5), ("c", 0.1), ("c", 0.2)], "k string, cost double")
    got = {x.k: x.t for x in costs.groupBy("k").agg(money.total(F.col("cost")).alias("t")).collect()}
    assert got == {"a": 4e-13, "b": 1e27, "c": 0.3}
