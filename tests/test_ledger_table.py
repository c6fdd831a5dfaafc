"""The stored ledger table: creation, month reads and busy days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerflow import schema as S
from ledgerflow.plans import reports, tables
from ledgerflow.sources import ledger as L


def made_up_ledger(spark, rows: int):
    """A ledger made up for the test: one category, nearly all of it on one day."""
    day = F.when(F.col("id") % 50 == 0, F.lit(dt.date(2024, 4, 2))).otherwise(F.lit(dt.date(2024, 3, 9)))
    return spark.range(rows).select(
        "id", F.lit(1.5).alias("cost"), day.alias("date"), F.lit("Food").alias("category"), F.lit("tea").alias("description")
    )


def test_new_table_can_be_read_without_a_schema(spark, tmp_path):
    path = str(tmp_path / "ledger")
    assert L.create(spark, path).count() == 0
    plain = spark.read.parquet(path)
    assert plain.columns == S.LEDGER_COLUMNS and plain.count() == 0


def test_rule_breakers_are_set_aside_in_one_pass(spark, tmp_path):
    good = made_up_ledger(spark, 10)
    bad = good.where("id < 3").withColumn("id", F.col("id") + 100).withColumn("cost", -F.col("cost"))
    stored, refused = tables.store_checked(spark, good.unionByName(bad), str(tmp_path))
    assert sorted(r.id for r in stored.collect()) == list(range(10))
    assert {(r.id, r.reason) for r in refused.collect()} == {(k, "cost_not_positive") for k in (100, 101, 102)}
    assert tables.store_checked(spark, good, str(tmp_path / "good"))[1].isEmpty()


def test_month_read_opens_one_folder(spark, tmp_path):
    path = str(tmp_path / "ledger")
    L.write_table(made_up_ledger(spark, 5000), path)
    april = L.read_month(spark, path, 2024, 4)
    assert april.count() == 100
    plan = april._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(ym" in plan


def test_busy_day_is_written_by_several_tasks(spark):
    merge = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merge, "false")  # so few rows would be merged into one task again
    try:
        tasks = L.layout(made_up_ledger(spark, 20000)).where(F.dayofmonth("date") == 9).select(F.spark_partition_id().alias("task"))
        assert tasks.distinct().count() > 1
    finally:
        spark.conf.set(merge, "true")


def test_year_with_a_newline_selects_nothing(spark):
    assert reports.list_expenses(made_up_ledger(spark, 100), "3", "2024\n").isEmpty()
    assert reports.list_expenses(made_up_ledger(spark, 100), "3", "2024").count() == 98
