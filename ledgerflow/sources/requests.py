"""Request logs: read with explicit schemas, one row per request.

Logs are collected at least once, so a request can appear several times
(rows sharing ``seq`` are identical copies) and rows can sit out of arrival
order.  :func:`distinct_requests` keeps one row per ``seq``; arrival order is
always taken from ``seq``, never from file order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.schema import REQUEST_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_log(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one request log with its explicit schema (no inference)."""
    return spark.read.schema(REQUEST_SCHEMAS[name]).parquet(table_path(root, name))


def distinct_requests(df: DataFrame) -> DataFrame:
    """One row per ``seq``: redelivered copies collapse into one request.

    Copies are equal in every column, so whole rows are compared, which needs
    no sorting; copies within a partition go before the shuffle.
    """
    return df.distinct()


def read_requests(spark: SparkSession, root: str, name: str) -> DataFrame:
    return distinct_requests(read_log(spark, root, name))
