"""Parsing and validation rules on small made-up request bodies, odd ones included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerflow.functions import dates, rules
from ledgerflow.plans import requests as P
from ledgerflow.sources import json_records as R

# Made-up request bodies for the test, covering the dirty shapes seen in logs.
BODIES = [
    ('{"cost": 8.4, "date": "2025-06-11", "category": "Food", "description": "plum cake"}', None),
    ('{"cost": -3.25, "date": "2025-06-12", "category": "Gas", "description": "refund"}', "cost_not_positive"),
    ('{"cost": 71234567.89, "date": "2025-06-13", "category": "Savings", "description": "bonds"}', None),
    ('{"cost": 9.1, "date": "2025-06-14", "category": "Utilities", "description": ""}', "description_empty"),
    ('{"cost": 33, "date": "2025-06-15", "category": "Other", "description": "' + "k" * 140 + '"}', "description_too_long"),
    ('{"cost": 12, "date": "2025-06-31", "category": "Food", "description": "no such day"}', "invalid_date"),
    ('{"cost": 17, "date": "2025-06-16", "category": "Hobby", "description": "yarn"}', "invalid_category"),
    ('{"cost": ' + " " * 70 + 'NaN, "date": "2025-06-17", "category": "Food", "description": "spaces"}', "invalid_cost"),
    ('{"cost": 6, "date": "2025-06-18", "category": "Food", "description": "closes early"},0]', "malformed_body"),
    ('{"cost": 6, "date": "2025-06-18", "category": "Food", "description": "closes early"},0] x', "malformed_body"),
    ('{"cost": 5, "date": "2025-3-7", "category": "Food"}', "description_empty"),
    ('{"cost": 5, "date": "2025-3-7", "category": "Food", "description": null}', "description_empty"),
    ('{"cost": 5, "date": "2025-3-7", "category": "Food", "description": " "}', None),
    ('{"cost": 5, "date": "2025-3-7", "category": "Food", "description": "' + "é" * 25 + '"}', None),
    ('{"cost": 5, "date": "2025-3-7", "category": "Food", "description": "' + "\U0001f35c" * 26 + '"}', "description_too_long"),
    ('{"cost": NaN, "date": "2025-03-07", "category": "Food", "description": "nan cost"}', "invalid_cost"),
    ('{"cost": Infinity, "date": "2025-03-07", "category": "Food", "description": "a: NaN, b"}', "invalid_cost"),
    ('{"cost": "12.50", "date": 1741305600, "category": "Food", "description": "text cost"}', None),
    ('{"cost": " 1e3 ", "date": 1741305600.5, "category": "Food", "description": "exp"}', None),
    ('{"cost": "12,50", "date": "2025-03-07", "category": "Food", "description": "comma"}', "invalid_cost"),
    ('{"cost": true, "date": "2025-03-07", "category": "Food", "description": "bool"}', "invalid_cost"),
    ('{"cost": 1e20, "date": "2025-03-07", "category": "Food", "description": "huge"}', "invalid_cost"),
    ('{"cost": 0, "date": "2025-03-07", "category": "Food", "description": "zero"}', "cost_not_positive"),
    ('{"cost": 5, "date": 1735689600000, "category": "Food", "description": "ms epoch"}', "invalid_date"),
    ('{"cost": 5, "date": [2025, 3, 7], "category": "Food", "description": "arr"}', "invalid_date_type"),
    ('{"cost": 5, "date": true, "category": "Food", "description": "bool date"}', "invalid_date_type"),
    ('{"cost": 5, "date": "2025-03-07", "category": "food", "description": "case"}', "invalid_category"),
    ('{"cost": 5, "date": "2025-03-07", "category": " Food", "description": "pad"}', "invalid_category"),
    ('{"cost": 5, "date": "2025-03-07", "category": "Food", "description": 7}', None),
    ('{"cost": 1, "cost": 2, "date": "2025-03-07", "category": "Food", "description": "dup"}', None),
    ('{"Cost": 5, "date": "2025-03-07", "category": "Food", "description": "case key"}', "missing_required"),
    ('{"cost": null, "date": "2025-03-07", "category": "Food", "description": "null"}', "missing_required"),
    ('{"cost": 5, "date": "2025-03-07", "category": "Food"} trailing', "malformed_body"),
    ("{'cost': 5}", "malformed_body"),
    ('[{"cost": 5}]', "malformed_body"),
    ('"text"', "malformed_body"),
    ("null", "malformed_body"),
    ("", "malformed_body"),
    ('{"cost": 5, "date": "2025-03-07",', "malformed_body"),
]


@pytest.fixture(scope="module")
def judged(spark):
    df = spark.createDataFrame(
        [(i, dt.datetime(2025, 1, 1), b) for i, (b, _) in enumerate(BODIES)], "seq long, received_at timestamp, body string"
    )
    return {r.seq: r for r in P.parse_posts(df).collect()}


@pytest.mark.parametrize("i", range(len(BODIES)))
def test_strict_reason(judged, i):
    assert judged[i].reason == BODIES[i][1], BODIES[i][0]


def test_values(judged):
    assert judged[17].cost_value == 12.5 and judged[17].date_value == dt.date(2025, 3, 7)
    assert judged[18].cost_value == 1000.0
    assert judged[28].description_value == "7"
    assert judged[29].cost_value == 2.0
    assert judged[10].date_value == dt.date(2025, 3, 7)


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2025-3-7", dt.date(2025, 3, 7)), ("2024-02-29", dt.date(2024, 2, 29)), ("2025-02-29", None),
        ("2025-02-30", None), ("2025-13-01", None), ("2025-003-07", None), ("2025", None),
        ("03/07/2025", None), ("2025-03-07 00:00:00", None), (" 2025-03-07", None), ("2025-03-07\n", None),
        ("２０２５-01-05", None), ("0000-01-01", None), ("0001-01-01", dt.date(1, 1, 1)),
        ("9999-12-31", dt.date(9999, 12, 31)), ("2025-12-31", dt.date(2025, 12, 31)),
    ],
)
def test_parse_ymd(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(dates.parse_ymd(F.col("t"))).first()[0]
    assert got == expected


@pytest.mark.parametrize(
    "epoch,expected",
    [
        (0.0, dt.date(1970, 1, 1)), (-0.5, dt.date(1969, 12, 31)), (1741305600.0, dt.date(2025, 3, 7)),
        (1741391999.9, dt.date(2025, 3, 7)), (1735689600000.0, None), (float("nan"), None),
        (float("inf"), None), (-62135596800.0, dt.date(1, 1, 1)), (-62135596800.5, None),
        (253402300799.0, dt.date(9999, 12, 31)), (253402300800.0, None),
    ],
)
def test_from_epoch(spark, epoch, expected):
    got = spark.createDataFrame([(epoch,)], "e double").select(dates.from_epoch(F.col("e"))).first()[0]
    assert got == expected


def test_bulk_dispositions(spark):
    # Made-up batch bodies: one clean, one with a fatal element, one empty.
    bodies = [
        (1, '[{"cost": 5, "date": "2025-01-01", "category": "Food"}, {"cost": 5, "date": "2025-02-30", "category": "Food"},'
            ' {"date": "2025-01-01", "category": "Food"}, {"cost": "7.20", "date": "2025-01-02", "category": "Gas", "description": null}]'),
        (2, '[{"cost": 5, "date": 1735689600, "category": "Food"}]'),
        (3, '[]'),
        (4, '[{"cost": 5, "date": "2025-02-30", "category": "Food"}]'),
        (5, '["Food"]'),
        (6, '{"cost": 5}'),
        (7, '[{"cost": -1, "date": "2025-01-01", "category": "Food"}, {"cost": 5, "date": "2025-01-01", "category": "Food"}]'),
    ]
    df = spark.createDataFrame([(s, dt.datetime(2025, 1, 1), b) for s, b in bodies], "seq long, received_at timestamp, body string")
    parsed = P.parse_bulk(df)
    disp = {(r.seq, r.pos): (r.disposition, r.reason) for r in P.bulk_row_dispositions(parsed).collect()}
    assert disp[(1, 0)] == ("kept", None)
    assert disp[(1, 1)] == ("skipped", "invalid_date")
    assert disp[(1, 2)] == ("skipped", "missing_required")
    assert disp[(1, 3)] == ("kept", None)
    assert disp[(2, 0)] == ("fatal", "invalid_date_type")
    assert disp[(5, 0)] == ("fatal", "invalid_record")
    assert disp[(7, 0)] == ("fatal", "cost_not_positive")
    status = {r.seq: (r.status, r.kept) for r in P.batch_status(parsed).collect()}
    assert status[1] == ("inserted", 2)
    assert status[2][0] == "aborted" and status[7][0] == "aborted"
    assert status[3][0] == "invalid_batch" and status[6][0] == "invalid_batch"
    assert status[4][0] == "no_valid_rows"
    rows = P.bulk_inserts(parsed, P.batch_status(parsed)).orderBy("pos").collect()
    assert [r.description for r in rows] == ["", None]


def test_form_rules(spark):
    # Made-up form submissions.
    rows = [
        (1, "Lunch", "2025-01-02", 12.5, "Food", None),
        (2, "", "2025-01-02", 12.5, "Food", "missing_fields"),
        (3, "Lunch", "2025-01-02", 0.0, "Food", "missing_fields"),
        (4, "Lunch", None, 12.5, "Food", "missing_date"),
        (5, "x" * 26, "2025-01-02", 12.5, "Food", "description_too_long"),
        (6, "Lunch", "2025-01-02 00:00:00", 12.5, "Food", "invalid_date"),
        (7, "Lunch", "2025-01-02", -5.0, "Food", "cost_not_positive"),
        (8, "Lunch", "2025-01-02", 5.0, "Snacks", "invalid_category"),
        (9, "Lunch", "2025-01-02", 5.0, "", "missing_fields"),
    ]
    df = spark.createDataFrame(
        [(s, dt.datetime(2025, 1, 1), d, dv, c, cat) for s, d, dv, c, cat, _ in rows],
        "seq long, submitted_at timestamp, description string, date_value string, cost double, category string",
    )
    got = {r.seq: r.reason for r in P.validate_forms(df).collect()}
    assert got == {r[0]: r[-1] for r in rows}


def test_batch_element_kinds(spark):
    # Made-up batch body with one element of every JSON kind.
    body = '[{"cost": "3", "date": 5, "category": null, "description": [1]}, null, 1.5, "s", true, [1], {}]'
    df = spark.createDataFrame([(1, dt.datetime(2025, 1, 1), body)], "seq long, received_at timestamp, body string")
    rows = {r.pos: r for r in P.batch_explode(P.parse_bulk(df)).collect()}
    assert [rows[i].element_kind for i in range(7)] == ["object", "null", "number", "string", "boolean", "array", "object"]
    first = rows[0]
    assert (first.cost_kind, first.cost_text, first.date_kind, first.date_num) == ("string", "3", "number", 5.0)
    assert (first.category_kind, first.description_kind) == ("null", "array")
    assert rows[6].cost_kind == "absent" and rows[1].cost_kind is None


def test_field_checks_are_independent(spark, judged):
    df = spark.createDataFrame(
        [(i, dt.datetime(2025, 1, 1), b) for i, (b, _) in enumerate(BODIES)], "seq long, received_at timestamp, body string"
    )
    flags = {r.seq: r for r in P.post_field_checks(P.parse_posts(df)).collect()}
    # Negative cost: only the cost flag fails.
    assert (flags[1].has_required, flags[1].description_ok, flags[1].date_ok, flags[1].cost_ok, flags[1].category_ok) == (
        True, True, True, False, True,
    )
    # Absent description counts as '' and fails; everything else passes.
    assert flags[10].description_ok is False and flags[10].date_ok and flags[10].cost_ok
    # Malformed bodies have no row.
    assert 32 not in flags and 37 not in flags


@pytest.mark.parametrize("job", [P.cost_coerce, P.date_normalize, P.date_parse, P.date_from_epoch, P.post_field_checks])
def test_rows_are_chosen_without_parsing_bodies_again(spark, tmp_path, job):
    path = str(tmp_path / "posts")
    spark.createDataFrame([(1, '{"cost": 5, "date": "2025-03-07"}')], "seq long, body string").write.parquet(path)
    parsed = rules.with_values(R.parse_records(spark.read.parquet(path)))

    def parses(df):
        return df._jdf.queryExecution().optimizedPlan().toString().lower().count("parsejson")

    assert parses(job(parsed)) <= parses(parsed) > 0
