"""Streaming jobs: same outcomes as the batch jobs, across stops and redelivery."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from conftest import sf_dir
from ledgerflow.operators import sequence
from ledgerflow.plans import reports
from ledgerflow.plans import requests as P
from ledgerflow.sources import requests as Q
from ledgerflow.streaming import jobs as SJ


def _split_log(spark, root, name, folder):
    """Write a log as two files, the second repeating some rows of the first."""
    log = Q.read_log(spark, root, name)
    first = log.filter(F.col("seq") % 2 == 0)
    second = log.filter(F.col("seq") % 2 == 1).unionByName(first.limit(20))
    first.coalesce(1).write.mode("append").parquet(os.path.join(folder, name))
    return second


def test_add_expense_stream_resumes_without_loss_or_repeats(spark):
    root = sf_dir("0.001")
    ledger = P.snapshot(spark, root)
    logs = tempfile.mkdtemp(prefix="ledgerflow-logs-")
    work = tempfile.mkdtemp(prefix="ledgerflow-stream-")
    second = _split_log(spark, root, "expense_posts", logs)
    SJ.add_expense_stream(spark, logs, ledger, work)  # first run sees one file, then stops
    second.coalesce(1).write.mode("append").parquet(os.path.join(logs, "expense_posts"))
    outputs = SJ.add_expense_stream(spark, logs, ledger, work)  # resumes from the checkpoint
    SJ.add_expense_stream(spark, logs, ledger, work)  # nothing new: no change

    got = outputs.read("outcomes", SJ.OUTCOME_SCHEMA)
    want = P.run_add_expense_requests(spark, root)
    assert got.count() == got.select("seq").distinct().count() == want.count()
    assert sorted(got.select("seq", "status", "reason").collect()) == sorted(want.select("seq", "status", "reason").collect())
    ids = [r.id for r in got.filter(F.col("id").isNotNull()).collect()]
    assert len(ids) == len(set(ids)) and min(ids) > sequence.max_id(ledger)
    assert outputs.read("ledger_rows", SJ.S.LEDGER_SCHEMA).count() == len(ids)


def test_monthly_totals_stream_matches_batch(spark):
    root = sf_dir("0.001")
    ledger = P.snapshot(spark, root)
    work = tempfile.mkdtemp(prefix="ledgerflow-stream-")
    got = {(r.year, r.month, r.category): r.total_cost for r in SJ.monthly_totals_stream(spark, root, ledger, work).collect()}
    v = P.validated_posts(spark, root)
    new_rows = P.post_inserts(v).select("cost", "date", "category", "description").withColumn("id", F.lit(0).cast("bigint"))
    want = reports.monthly_category_totals(ledger.unionByName(new_rows))
    want = {(r.year, r.month, r.category): r.total_cost for r in want.collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-6 for k in want)
