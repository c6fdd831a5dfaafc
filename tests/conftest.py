"""Shared fixtures: a local Spark session and the test table folders.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from ledgerflow import session as lf_session

DATA_DIR = os.environ["TEST_DATA_DIR"]
TABLES = [
    "expense_ledger", "expense_posts", "bulk_posts", "expense_puts", "expense_deletes",
    "expense_lookups", "summary_requests", "form_submissions",
]


def sf_dir(scale: str) -> str:
    return os.path.join(DATA_DIR, f"sf{scale}")


@pytest.fixture(scope="session")
def spark():
    s = (
        SparkSession.builder.master("local[8]")
        .appName("ledgerflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerflow-test-"))
    lf_session.prepare(s)
    yield s


class Expected:
    def __init__(self, columns, rows):
        self.columns, self.rows = columns, rows


def duck(root: str, sql: str) -> Expected:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return Expected(cols, [tuple(r) for r in cur.fetchall()])


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def assert_same_rows(spark_df, expected: Expected, rel: float = 1e-9):
    """Order-insensitive comparison with a relative tolerance for floats."""
    assert spark_df.columns == expected.columns, (spark_df.columns, expected.columns)
    a = [tuple(_norm(x) for x in r) for r in spark_df.collect()]
    b = [tuple(_norm(x) for x in r) for r in expected.rows]
    assert len(a) == len(b), (len(a), len(b))

    def close(x, y):
        if isinstance(x, float) or isinstance(y, float):
            if x is None or y is None:
                return x is y
            return math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-9)
        if isinstance(x, tuple) and isinstance(y, tuple):
            return len(x) == len(y) and all(close(p, q) for p, q in zip(x, y))
        return x == y

    def key(r):
        return tuple(x for x in r if not isinstance(x, (float, tuple)))

    from collections import defaultdict
    pool = defaultdict(list)
    for r in b:
        pool[repr(key(r))].append(r)
    for r in a:
        cands = pool.get(repr(key(r)), [])
        for i, c in enumerate(cands):
            if all(close(x, y) for x, y in zip(r, c)):
                cands.pop(i)
                break
        else:
            raise AssertionError(f"row {r} has no match; candidates {cands[:3]}")
