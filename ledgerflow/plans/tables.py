"""Jobs that create, check, store and export the ledger table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow import schema as S
from ledgerflow import session
from ledgerflow.functions import dates
from ledgerflow.plans import reports, requests
from ledgerflow.sources import export
from ledgerflow.sources import ledger as L


def create_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Create the typed ledger table at ``path`` if absent; return its rows."""
    return L.create(spark, path)


def store_checked(spark: SparkSession, ledger: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Check the table rules, store good rows as the ledger table and set
    rule-breaking rows aside with a reason.

    Returns (stored rows, quarantined rows), both read back from storage.
    """
    checked = L.check_rules(ledger).withColumn("kept", F.col("reason").isNull())
    order = ["kept", L.PARTITION_COLUMN, "category", "date"]
    laid_out = checked.withColumn(L.PARTITION_COLUMN, dates.year_month(F.col("date"))).repartitionByRange(*order, "id").sortWithinPartitions(*order)
    # One pass writes both, each under a folder of its own.
    laid_out.write.mode("errorifexists").partitionBy("kept", L.PARTITION_COLUMN).parquet(f"{out_dir}/checked")
    back = spark.read.schema(f"{S.LEDGER_DDL}, reason STRING, kept BOOLEAN, {L.PARTITION_COLUMN} INT").parquet(f"{out_dir}/checked")
    return back.where("kept").select(*S.LEDGER_COLUMNS), back.where("not kept").select(*S.LEDGER_COLUMNS, "reason")


def run_ledger_create(spark: SparkSession, root: str, table_path: str | None = None) -> DataFrame:
    """Ensure a ledger table exists (seeded from the snapshot when new) and return it.

    With no ``table_path`` the table is the snapshot itself, which already
    exists and is returned untouched.
    """
    return create_ledger(spark, table_path or L.snapshot_path(root))


def run_ledger_write(spark: SparkSession, root: str) -> DataFrame:
    """Load the snapshot with the explicit schema, check it and store it."""
    session.prepare(spark)
    out_dir = session.new_work_dir(spark, "ledger_write")
    stored, _ = store_checked(spark, L.read_snapshot(spark, L.snapshot_path(root)), out_dir)
    return stored


def run_ledger_rule_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine of an unchecked snapshot: every line that breaks a table rule, with its reason.

    The lines that are absent are those that :func:`store_checked` would store.
    """
    session.prepare(spark)
    lines = spark.read.schema(S.RAW_SNAPSHOT_DDL).parquet(f"{root.rstrip('/')}/ledger_snapshot_raw.parquet")
    path = f"{session.new_work_dir(spark, 'rule_rejects')}/ledger_rejects"
    L.check_rules(lines).where("reason is not null").write.parquet(path)
    return spark.read.parquet(path)


def run_delete_where(spark: SparkSession, root: str, column: str = "description", value: str = "Groceries",
                     path: str | None = None, run: str | None = None) -> DataFrame:
    """Remove rows equal on one column from the ledger at ``path`` (a new one if None); return what remains.

    Only the removed rows are written.
    """
    store = requests.lasting_ledger(spark, root, path)
    run = run or f"delete {column} {value}"
    if store.run_named(run) is None:
        ledger = store.read()
        gone = session.reliable_checkpoint(reports.where_equal(ledger, column, value).select("*", F.lit(False).alias("added")))
        store.apply(run, gone, store.last.last_id, (0, 0, gone.count()))
    return store.read()


def run_expense_json_export(spark: SparkSession, root: str) -> DataFrame:
    """Export every row as a JSON object (JSON lines) and return (id, json)."""
    session.prepare(spark)
    rows = export.rows_as_json(L.read_snapshot(spark, L.snapshot_path(root)))
    path = f"{session.new_work_dir(spark, 'expense_json')}/expenses"
    export.write_json_lines(rows.select("json"), path)
    back = export.read_json_lines(spark, path)
    return back.select(
        F.get_json_object("value", "$.id").cast("bigint").alias("id"), F.col("value").alias("json")
    )


def run_summary_documents(spark: SparkSession, root: str) -> DataFrame:
    """Write one nested summary document per month as JSON and return them."""
    session.prepare(spark)
    docs = reports.summary_documents(L.read_snapshot(spark, L.snapshot_path(root)))
    path = f"{session.new_work_dir(spark, 'summary_documents')}/documents"
    export.write_documents(docs, path)
    return export.read_documents(spark, path)
