"""The ledger table: creation, typed reads, rule checks and the stored layout.

The ledger is a Parquet table partitioned by ``ym`` (year * 100 + month of the
expense date) and sorted by category and date inside each month, so a read
for one month prunes to one folder and a category filter skips row groups by
their min/max statistics.  ``ym`` is a storage column only; readers get the
five ledger columns.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow import schema as S
from ledgerflow.functions import dates, rules

PARTITION_COLUMN = "ym"


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Read a ledger snapshot file or folder with the explicit ledger schema."""
    return spark.read.schema(S.LEDGER_SCHEMA).parquet(path)


def snapshot_path(root: str) -> str:
    return f"{root.rstrip('/')}/expense_ledger.parquet"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a ledger table written by :func:`write_table` (five columns)."""
    df = spark.read.schema(
        f"{S.LEDGER_DDL}, {PARTITION_COLUMN} INT"
    ).parquet(path)
    return df.select(*S.LEDGER_COLUMNS)


def read_month(spark: SparkSession, path: str, year: int, month: int) -> DataFrame:
    """One month of a stored ledger table; only that month's folder is opened."""
    stored = spark.read.schema(f"{S.LEDGER_DDL}, {PARTITION_COLUMN} INT").parquet(path)
    return stored.where(F.col(PARTITION_COLUMN) == year * 100 + month).select(*S.LEDGER_COLUMNS)


def create(spark: SparkSession, path: str) -> DataFrame:
    """Create an empty ledger table at ``path`` unless one is there; return its rows.

    An existing table is never altered, overwritten or emptied, so running
    this twice gives the same result as once.
    """
    if not _exists(spark, path):
        # One file without rows carries the five columns.
        spark.createDataFrame([], S.LEDGER_SCHEMA).coalesce(1).write.mode("errorifexists").parquet(path)
    return read_existing(spark, path)


def read_existing(spark: SparkSession, path: str) -> DataFrame:
    """Rows of an existing ledger: a table written here, or a plain snapshot file."""
    if path.rstrip("/").endswith(".parquet") and os.path.isfile(path.replace("file:", "", 1)):
        return read_snapshot(spark, path)
    return read_table(spark, path)


def rule_violation(id_is_repeated: Column) -> Column:
    """First ledger table rule a row breaks, NULL when it keeps them all."""
    cost = F.col("cost")
    missing = F.col("id").isNull() | cost.isNull() | F.col("date").isNull() | F.col("category").isNull()
    return (
        F.when(missing, F.lit(S.MISSING_REQUIRED))
        .when(F.isnan(cost) | (F.abs(cost) == F.lit(float("inf"))), F.lit(S.INVALID_COST))
        .when(cost <= 0, F.lit(S.COST_NOT_POSITIVE))
        .when(~rules.check_category(F.col("category")), F.lit(S.INVALID_CATEGORY))
        .when(id_is_repeated, F.lit(S.REPEATED_ID))
    )


def check_rules(ledger: DataFrame) -> DataFrame:
    """Add ``reason``: why a row may not be stored, NULL for good rows.

    Every row of an id that appears more than once is set aside, whatever else
    is wrong with the other rows.  Ids are counted before they are joined back,
    so a placeholder id on many rows never gathers them in one task.
    """
    repeated = ledger.groupBy(F.col("id").alias("_id")).agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1")
    counted = ledger.join(repeated, ledger["id"] == repeated["_id"], "left")
    return counted.select(*[ledger[c] for c in ledger.columns], rule_violation(F.col("_id").isNotNull()).alias("reason"))


def layout(ledger: DataFrame) -> DataFrame:
    """Cluster rows by month, then category and date, for pruned reads.

    Range partitioning on (ym, category, date, id) spreads a busy month, and
    even one category's busy day, over several writers.
    """
    with_ym = ledger.withColumn(PARTITION_COLUMN, dates.year_month(F.col("date")))
    return with_ym.repartitionByRange(PARTITION_COLUMN, "category", "date", "id").sortWithinPartitions(
        PARTITION_COLUMN, "category", "date"
    )


def write_table(ledger: DataFrame, path: str) -> None:
    """Write the five ledger columns as a month-partitioned table at a new path."""
    layout(ledger.select(*S.LEDGER_COLUMNS)).write.mode("errorifexists").partitionBy(
        PARTITION_COLUMN
    ).parquet(path)
