"""What a run of requests changes in a lasting ledger.

A run reads only the rows that its requests name and writes only what changes
(see :mod:`ledgerflow.sources.ledger_store`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from ledgerflow import schema as S
from ledgerflow import session
from ledgerflow.sources.ledger_store import LedgerStore

MAX_SEQ = 2**63 - 1
VALUES = ["cost", "date", "category", "description"]


SPREAD = 64


def spread(requests: DataFrame) -> DataFrame:
    """Deal requests (id, seq) so that those of one busy id lie in many partitions.

    After a join on id they lie in one, and an aggregate by id would take them
    as they are.  Dealt anew, each partition adds up its part first.
    """
    return requests.repartition("id", F.pmod(F.xxhash64("seq"), F.lit(SPREAD)))


def lifetimes(born: DataFrame, puts: DataFrame, deletes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(life, effective) of expenses, by what ``puts`` and ``deletes`` (seq, id) do to them in seq order.

    ``born`` has one row per id, with ``born``, the seq it began at.  ``life``
    adds ``died``: the first delete after that, null while it lives.
    ``effective`` holds the replacements that met a living expense.
    """
    born = session.reliable_checkpoint(born)
    after = deletes.select("seq", "id").join(born.select("id", "born"), "id").where("seq > born")
    died = spread(after).groupBy("id").agg(F.min("seq").alias("died"))
    life = session.reliable_checkpoint(born.join(died, "id", "left"))
    met = puts.join(life.select("id", "born", "died"), "id")
    effective = met.where((F.col("seq") > F.col("born")) & (F.col("seq") < F.coalesce("died", F.lit(MAX_SEQ))))
    return life, effective.select(*puts.columns)


def apply_requests(
    store: LedgerStore,
    name: str,
    inserts: DataFrame | None = None,
    puts: DataFrame | None = None,
    deletes: DataFrame | None = None,
    inserted: int | None = None,
    reports: dict[str, DataFrame] | None = None,
) -> Row:
    """Apply the requests of run ``name`` in seq order and store what they change.

    ``inserts`` (id, seq, values) hold ids that follow the largest ever used,
    ``puts`` (seq, id, values) valid replacements, ``deletes`` seq and id.  An
    expense that the run both inserts and deletes counts as both, and leaves
    nothing.  ``reports`` are tables to keep with the run.
    """
    empty = store.spark.createDataFrame([], f"seq BIGINT, {S.LEDGER_DDL}")
    inserts, puts, deletes = (empty if t is None else t for t in (inserts, puts, deletes))
    if inserted is None:
        inserted = inserts.count()
    last_id = store.last.last_id + inserted
    new = inserts.select("id", F.col("seq").alias("born"), F.lit(False).alias("stood"), *VALUES)
    if puts is empty and deletes is empty:
        return store.apply(name, new.select("id", *VALUES, F.lit(True).alias("added")), last_id, (inserted, 0, 0), reports)

    named = puts.select("id").unionByName(deletes.select("id")).distinct()
    standing = store.find(named).select("id", F.lit(S.SNAPSHOT_SEQ).alias("born"), F.lit(True).alias("stood"), *VALUES)
    life, effective = lifetimes(standing.unionByName(new.join(named, "id", "left_semi")), puts, deletes)
    latest = spread(effective).groupBy("id").agg(F.max_by(F.struct(*VALUES), "seq").alias("new"), F.count("*").alias("replaced"))
    touched = session.reliable_checkpoint(life.join(latest, "id", "left"))
    updated, deleted = touched.agg(F.coalesce(F.sum("replaced"), F.lit(0)), F.count("died")).first()

    taken = touched.where("stood and (died is not null or new is not null)").select("id", *VALUES, F.lit(False).alias("added"))
    given = touched.where("died is null and (new is not null or not stood)")
    given = given.select("id", *[F.when(F.col("new").isNull(), F.col(c)).otherwise(F.col("new")[c]).alias(c) for c in VALUES], F.lit(True).alias("added"))
    untouched = new.join(named, "id", "left_anti").select("id", *VALUES, F.lit(True).alias("added"))
    return store.apply(name, taken.unionByName(given).unionByName(untouched), last_id, (inserted, updated, deleted), reports)
