"""Streaming request jobs: read the logs as streams and apply them as they arrive.

Every stream is read with an explicit schema and collapsed to one row per
``seq`` by a stateful ``dropDuplicates`` (a redelivered copy, however late,
is dropped by the state kept in the query checkpoint).  Micro-batches are
applied with ``foreachBatch`` and committed exactly once through
:class:`~ledgerflow.streaming.batches.BatchOutputs`; after a stop the query
resumes from its checkpoint without losing or repeating a request.

New ids continue after the largest id committed so far (or the snapshot's),
so they are unique, above the snapshot and never reused.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow import schema as S
from ledgerflow import session
from ledgerflow.functions import money
from ledgerflow.operators import sequence
from ledgerflow.plans import replay as RP
from ledgerflow.plans import reports
from ledgerflow.plans import requests as P
from ledgerflow.sources import ledger as L
from ledgerflow.streaming.batches import BatchOutputs

OUTCOME_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("id", T.LongType()),
    ]
)
BULK_OUTCOME_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("inserted", T.LongType()),
        T.StructField("first_id", T.LongType()),
    ]
)
REJECTED_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)
TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("category", T.StringType()),
        T.StructField("total", T.StructType([T.StructField("units", T.DecimalType(38, 0)), T.StructField("fraction", T.DecimalType(38, 18))])),
    ]
)


def read_log_stream(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """A request log as a stream of Parquet files, one row per seq.

    The log is the folder ``<folder>/<name>`` when there is one (new files
    land there), else the single file ``<folder>/<name>.parquet``.  A
    micro-batch takes all new files unless ``max_files`` limits them.
    """
    reader = spark.readStream.schema(S.REQUEST_SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    log_dir = f"{folder.rstrip('/')}/{name}"
    if L._exists(spark, log_dir):
        stream = reader.parquet(log_dir)
    else:
        stream = reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
    return stream.dropDuplicates(["seq"])


def _configure(spark: SparkSession) -> None:
    session.prepare(spark)
    # Seen-seq state grows with the log; RocksDB keeps it off the JVM heap.
    spark.conf.set(
        "spark.sql.streaming.stateStore.providerClass",
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    )


def _next_base(outputs: BatchOutputs, ledger_max: int) -> int:
    rows = outputs.read("ledger_rows", S.LEDGER_SCHEMA)
    seen = rows.agg(F.max("id")).first()[0]
    return max(ledger_max, seen or 0)


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def add_expense_stream(spark: SparkSession, log_folder: str, ledger: DataFrame, work_dir: str) -> BatchOutputs:
    """Apply single inserts from a stream; returns the committed outputs."""
    _configure(spark)
    outputs = BatchOutputs(spark, f"{work_dir}/outputs")
    ledger_max = sequence.max_id(ledger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if outputs.skip_committed(batch, batch_id):
            return
        v = session.reliable_checkpoint(P.parse_posts(batch))
        numbered = P.insert_rows(_next_base(outputs, ledger_max), P.post_inserts(v))
        outputs.write(batch_id, {
            "outcomes": P._outcome_rows(v, numbered),
            "rejected": v.filter(F.col("reason").isNotNull()).select("seq", "received_at", "body", "reason"),
            "ledger_rows": numbered.select(*S.LEDGER_COLUMNS),
        })

    _run(read_log_stream(spark, log_folder, "expense_posts"), handle, f"{work_dir}/checkpoint")
    return outputs


def bulk_expense_stream(spark: SparkSession, log_folder: str, ledger: DataFrame, work_dir: str) -> BatchOutputs:
    """Apply batch inserts from a stream, all or nothing per batch request."""
    _configure(spark)
    outputs = BatchOutputs(spark, f"{work_dir}/outputs")
    ledger_max = sequence.max_id(ledger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if outputs.skip_committed(batch, batch_id):
            return
        parsed = session.reliable_checkpoint(P.parse_bulk(batch))
        status = P.batch_status(parsed)
        numbered = P.insert_rows(_next_base(outputs, ledger_max), P.bulk_inserts(parsed, status))
        outputs.write(batch_id, {
            "outcomes": P.bulk_outcomes(status, numbered),
            "ledger_rows": numbered.select(*S.LEDGER_COLUMNS),
        })

    _run(read_log_stream(spark, log_folder, "bulk_posts"), handle, f"{work_dir}/checkpoint")
    return outputs


def monthly_totals_stream(spark: SparkSession, log_folder: str, ledger: DataFrame, work_dir: str) -> DataFrame:
    """Per-month, per-category totals over the ledger plus streamed inserts.

    Each micro-batch commits the partial sums of its created expenses by the
    month of their own date (back-dated ones included); the current totals
    are the snapshot's totals plus every committed partial.
    """
    _configure(spark)
    outputs = BatchOutputs(spark, f"{work_dir}/outputs")

    def handle(batch: DataFrame, batch_id: int) -> None:
        if outputs.skip_committed(batch, batch_id):
            return
        v = session.reliable_checkpoint(P.parse_posts(batch))
        created = P.post_inserts(v)
        partial = created.groupBy(F.year("date").alias("year"), F.month("date").alias("month"), "category").agg(
            money.exact_sum(F.col("cost")).alias("total")
        )
        outputs.write(batch_id, {"partial_totals": partial})

    _run(read_log_stream(spark, log_folder, "expense_posts"), handle, f"{work_dir}/checkpoint")
    base = ledger.groupBy(F.year("date").alias("year"), F.month("date").alias("month"), "category").agg(
        money.exact_sum(F.col("cost")).alias("total")
    )
    parts = base.unionByName(outputs.read("partial_totals", TOTALS_SCHEMA))
    return parts.groupBy("year", "month", "category").agg(money.as_double(money.add_up(F.col("total"))).alias("total_cost"))


MUTATION_LOGS = ("expense_posts", "bulk_posts", "form_submissions", "expense_puts", "expense_deletes")


def received_requests(spark: SparkSession, log_folder: str, work_dir: str) -> Callable[[str], DataFrame]:
    """Stream in what is new in every mutation log; the result reads all requests received so far."""
    _configure(spark)
    stores = {}
    for name in MUTATION_LOGS:
        outputs = BatchOutputs(spark, f"{work_dir}/{name}")

        def handle(batch: DataFrame, batch_id: int, outputs=outputs) -> None:
            if not outputs.skip_committed(batch, batch_id):
                outputs.write(batch_id, {"requests": batch})

        _run(read_log_stream(spark, log_folder, name), handle, f"{work_dir}/{name}-checkpoint")
        stores[name] = outputs
    return lambda name: stores[name].read("requests", S.REQUEST_SCHEMAS[name])


def request_log_stream(spark: SparkSession, log_folder: str, ledger: DataFrame, work_dir: str) -> DataFrame:
    """Keep every mutation log's distinct requests as they stream in, then
    publish the ledger as the ordered replay of everything received.

    Late requests take effect in their seq position because the ledger is
    always rebuilt from the snapshot and the full set of received requests.
    """
    r = RP.build_from(spark, ledger, received_requests(spark, log_folder, work_dir))
    path = f"{work_dir}/ledger-{uuid.uuid4().hex}"
    L.write_table(RP.final_ledger(r), path)
    return L.read_table(spark, path)


def request_log_stream_outcomes(spark: SparkSession, log_folder: str, ledger: DataFrame, work_dir: str) -> DataFrame:
    """What became of each mutation request received so far, judged at its seq position.

    A late request may change the outcome of later ones, so outcomes are those
    of a replay of everything received.
    """
    r = RP.build_from(spark, ledger, received_requests(spark, log_folder, work_dir))
    path = f"{work_dir}/outcomes-{uuid.uuid4().hex}"
    RP.mutation_outcomes(r).write.parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- jobs


def _snapshot(spark, root):
    return P.snapshot(spark, root)


def run_add_expense_stream(spark: SparkSession, root: str) -> DataFrame:
    work = session.new_work_dir(spark, "add_expense_stream")
    outputs = add_expense_stream(spark, root, _snapshot(spark, root), work)
    return outputs.read("outcomes", OUTCOME_SCHEMA)


def run_bulk_expense_stream(spark: SparkSession, root: str) -> DataFrame:
    work = session.new_work_dir(spark, "bulk_expense_stream")
    outputs = bulk_expense_stream(spark, root, _snapshot(spark, root), work)
    return outputs.read("outcomes", BULK_OUTCOME_SCHEMA)


def run_monthly_totals_stream(spark: SparkSession, root: str) -> DataFrame:
    work = session.new_work_dir(spark, "monthly_totals_stream")
    return monthly_totals_stream(spark, root, _snapshot(spark, root), work)


def run_request_log_stream(spark: SparkSession, root: str) -> DataFrame:
    work = session.new_work_dir(spark, "request_log_stream")
    return request_log_stream(spark, root, _snapshot(spark, root), work)


def run_request_log_stream_outcomes(spark: SparkSession, root: str) -> DataFrame:
    work = session.new_work_dir(spark, "request_log_stream_outcomes")
    return request_log_stream_outcomes(spark, root, _snapshot(spark, root), work)
