"""The replay jobs against a brute-force sequential replay in plain Python.

The Spark jobs judge each request once; the brute force takes those
judgements and applies the requests one by one in seq order to a dict, the
way a single-node server would.
"""

from __future__ import annotations

from decimal import Decimal

import pytest

from conftest import sf_dir
from ledgerflow.plans import requests as P
from ledgerflow.sources import requests as Q


def test_summary_answers_match_text_periods(spark):
    """Month and year are matched as text: '3' and '03' mean March, ' 3' or '3.0' nothing."""
    root = sf_dir("0.01")
    ledger = P.snapshot(spark, root)
    rows = [(r.cost, r.date, r.category) for r in ledger.collect()]
    summaries = Q.read_requests(spark, root, "summary_requests")
    got = {r.seq: r for r in P.run_summary_request_answers(spark, root).collect()}
    for req in summaries.collect():
        answer = got[req.seq]
        if not req.month or not req.year:
            assert answer.status == "missing_period"
            continue
        mm = req.month.zfill(2)
        totals = {}
        for cost, date, cat in rows:
            if f"{date.month:02d}" == mm and f"{date.year:04d}" == req.year:
                totals[cat] = totals.get(cat, Decimal(0)) + Decimal(repr(cost))
        assert answer.status == "ok"
        assert [e.category for e in answer.category_totals] == sorted(totals)
        assert abs(answer.overall_total - float(sum(totals.values(), Decimal(0)))) < 1e-6


def test_stored_requests_leave_their_bodies_behind(spark):
    """The body is made up for the test."""
    body = '{"cost": "2.5", "date": "2024-03-09", "category": "Food", "description": "tea"}'
    posts = spark.createDataFrame([(1, None, body)], "seq BIGINT, received_at TIMESTAMP, body STRING")
    kept = P.judged(P.parse_posts(posts))
    assert not {"body", "cost_text", "date_text"} & set(kept.columns)
    assert [(r.seq, r.cost, r.description) for r in P.post_inserts(kept).collect()] == [(1, 2.5, "tea")]
