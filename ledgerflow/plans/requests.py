"""Request handling: validate request logs and apply them to a ledger snapshot.

Each request log is read with its explicit schema, collapsed to one row per
``seq`` and validated with column rules (no Python per row).  Accepted
inserts get dense ids after the snapshot's largest id, in arrival order, via
:func:`ledgerflow.operators.sequence.assign_ids`.

Jobs that change the ledger do so as one run of a lasting ledger (see
:mod:`ledgerflow.sources.ledger_store`), together with the per-request outcomes
and a quarantine of rejected requests.  ``path`` names the ledger and ``run``
the delivery of requests: a run that is finished is not applied again, and a
stopped one starts afresh, so nothing is duplicated or lost.  Without ``path``
the ledger starts from the snapshot, in a folder of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow import schema as S
from ledgerflow import session
from ledgerflow.functions import dates, money, rules
from ledgerflow.functions import json_fields as J
from ledgerflow.operators import sequence
from ledgerflow.plans.changes import apply_requests, spread
from ledgerflow.sources import json_records as R
from ledgerflow.sources import ledger as L
from ledgerflow.sources import requests as Q
from ledgerflow.sources.ledger_store import LedgerStore

CREATED, REJECTED, UPDATED, NOT_FOUND, DELETED, FOUND = (
    "created",
    "rejected",
    "updated",
    "not_found",
    "deleted",
    "found",
)
INSERTED, ABORTED, NO_VALID_ROWS = "inserted", "aborted", "no_valid_rows"
OK, MISSING_PERIOD = "ok", "missing_period"



def _null(type_name: str) -> Column:
    return F.lit(None).cast(type_name)


def snapshot(spark: SparkSession, root: str) -> DataFrame:
    return L.read_snapshot(spark, L.snapshot_path(root))


def _new_row(cost: Column, date: Column, category: Column, description: Column) -> list[Column]:
    return [
        cost.cast("double").alias("cost"),
        date.alias("date"),
        category.alias("category"),
        description.alias("description"),
    ]


# ---------------------------------------------------------------- single inserts


def parse_posts(posts: DataFrame) -> DataFrame:
    """Distinct posts with raw fields, normalised values and the strict reason."""
    parsed = rules.with_values(R.parse_records(posts))
    return parsed.withColumn("reason", rules.strict_reason(F.col("malformed")))


def post_records(parsed: DataFrame) -> DataFrame:
    """The json_records_read view: raw fields, all NULL for malformed bodies."""
    cols = [F.when(~F.col("malformed"), F.col(c)).alias(c) for c in R.RAW_COLUMNS]
    return parsed.select("seq", "malformed", *cols)


def _rows_where(parsed: DataFrame, kept: Column, *columns: Column) -> DataFrame:
    """``columns`` of the parsed rows that meet ``kept``.

    A filter on parsed fields would be moved down to the stored bodies, and
    there parse a body again for every mention of a field.  A generator is not
    moved, so each body is parsed once.
    """
    return parsed.select(F.inline(F.when(kept, F.array(F.struct(*columns)))))


def date_parse(parsed: DataFrame) -> DataFrame:
    """String dates of object bodies: the text and its parsed DATE."""
    is_text = ~F.col("malformed") & (F.col("date_kind") == J.STRING)
    return _rows_where(parsed, is_text, F.col("seq"), F.col("date_text"), F.col("date_value").alias("date"))


def date_from_epoch(parsed: DataFrame) -> DataFrame:
    """Numeric dates of object bodies: the epoch seconds and their UTC DATE."""
    is_number = ~F.col("malformed") & (F.col("date_kind") == J.NUMBER)
    return _rows_where(parsed, is_number, F.col("seq"), F.col("date_num").alias("epoch"), F.col("date_value").alias("date"))


def date_normalize(parsed: DataFrame) -> DataFrame:
    """Every present date: parsed by its JSON kind, with a reason when it fails."""
    present = ~F.col("malformed") & ~F.col("date_kind").isin(J.ABSENT, J.NULL)
    reason = F.when(~F.col("date_kind").isin(J.STRING, J.NUMBER), F.lit(S.INVALID_DATE_TYPE)).when(
        F.col("date_value").isNull(), F.lit(S.INVALID_DATE)
    )
    return _rows_where(parsed, present, F.col("seq"), F.col("date_value").alias("date"), reason.alias("reason"))


def cost_coerce(parsed: DataFrame) -> DataFrame:
    """Every present cost as a number; NULL when it is not one."""
    present = ~F.col("malformed") & ~F.col("cost_kind").isin(J.ABSENT, J.NULL)
    return _rows_where(parsed, present, F.col("seq"), F.col("cost_value").alias("cost"))


def post_field_checks(parsed: DataFrame) -> DataFrame:
    """Each rule judged on its own, for a data-quality profile of the log."""
    desc = F.when(F.col("description_kind") == J.ABSENT, F.lit("")).otherwise(F.col("description_value"))
    return _rows_where(
        parsed,
        ~F.col("malformed"),
        F.col("seq"),
        rules.check_required().alias("has_required"),
        rules.check_description(desc).alias("description_ok"),
        (F.col("date_kind").isin(J.STRING, J.NUMBER) & F.col("date_value").isNotNull()).alias("date_ok"),
        rules.check_cost(F.col("cost_value")).alias("cost_ok"),
        ((F.col("category_kind") == J.STRING) & rules.check_category(F.col("category_text"))).alias("category_ok"),
    )


def post_inserts(validated: DataFrame, *keep: Column) -> DataFrame:
    """Accepted posts as new ledger rows keyed by (seq, pos = 0), after further columns to keep."""
    return validated.filter(F.col("reason").isNull()).select(
        *keep,
        "seq",
        F.lit(0).alias("pos"),
        *_new_row(F.col("cost_value"), F.col("date_value"), F.col("category_text"), rules.stored_description()),
    )


# ---------------------------------------------------------------- entry form


def validate_forms(forms: DataFrame) -> DataFrame:
    return forms.withColumn("reason", rules.form_reason())


def form_inserts(validated: DataFrame, *keep: Column) -> DataFrame:
    return validated.filter(F.col("reason").isNull()).select(
        *keep,
        "seq",
        F.lit(0).alias("pos"),
        *_new_row(F.col("cost"), dates.parse_ymd(F.col("date_value")), F.col("category"), F.col("description")),
    )


# ---------------------------------------------------------------- batches


def parse_bulk(batches: DataFrame) -> DataFrame:
    """Element rows of every batch with their disposition (see :func:`rules.bulk_disposition`)."""
    elements = rules.with_values(R.parse_batches(batches))
    judged = elements.withColumn("_d", F.when(F.col("pos").isNotNull(), rules.bulk_disposition()))
    return judged.select("*", F.col("_d.disposition").alias("disposition"), F.col("_d.reason").alias("reason")).drop("_d")


def batch_explode(parsed: DataFrame) -> DataFrame:
    """Elements in array order; field columns only for object elements."""
    obj = F.col("element_kind") == J.OBJECT
    return parsed.filter(F.col("pos").isNotNull()).select(
        "seq", F.col("pos").cast("int").alias("pos"), "element_kind",
        *[F.when(obj, F.col(c)).alias(c) for c in R.RAW_COLUMNS],
    )


def bulk_row_dispositions(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("pos").isNotNull()).select(
        "seq", F.col("pos").cast("int").alias("pos"), "disposition", "reason"
    )


def batch_status(parsed: DataFrame) -> DataFrame:
    """(seq, status, kept) per batch: invalid_batch, aborted, no_valid_rows or inserted."""
    per_batch = parsed.groupBy("seq").agg(
        F.max("batch_size").alias("size"),
        F.count_if(F.col("disposition") == rules.FATAL).alias("fatal"),
        F.count_if(F.col("disposition") == rules.KEPT).alias("kept"),
    )
    status = (
        F.when(F.coalesce(F.col("size"), F.lit(0)) == 0, F.lit(S.INVALID_BATCH))
        .when(F.col("fatal") > 0, F.lit(ABORTED))
        .when(F.col("kept") == 0, F.lit(NO_VALID_ROWS))
        .otherwise(F.lit(INSERTED))
    )
    return per_batch.select("seq", status.alias("status"), "kept")


def bulk_inserts(parsed: DataFrame, status: DataFrame, *keep: Column) -> DataFrame:
    """Kept elements of inserted batches as new ledger rows keyed by (seq, pos)."""
    good = status.filter(F.col("status") == INSERTED).select("seq")
    kept = parsed.filter(F.col("disposition") == rules.KEPT).join(good, "seq", "left_semi")
    return kept.select(
        *keep,
        "seq",
        F.col("pos").cast("int").alias("pos"),
        *_new_row(F.col("cost_value"), F.col("date_value"), F.col("category_text"), rules.stored_description()),
    )


def bulk_outcomes(status: DataFrame, numbered: DataFrame) -> DataFrame:
    """(seq, status, inserted, first_id) per batch."""
    firsts = numbered.groupBy("seq").agg(F.min("id").alias("first_id"))
    joined = status.join(firsts, "seq", "left")
    ins = F.col("status") == INSERTED
    return joined.select(
        "seq",
        "status",
        F.when(ins, F.col("kept")).otherwise(F.lit(0)).cast("bigint").alias("inserted"),
        F.when(ins, F.col("first_id")).alias("first_id"),
    )


# ---------------------------------------------------------------- replacements


def parse_puts(puts: DataFrame) -> DataFrame:
    parsed = rules.with_values(R.parse_records(puts))
    return parsed.withColumn("reason", rules.update_reason(F.col("malformed")))


def valid_put_values(validated: DataFrame, *keep: Column) -> DataFrame:
    """Valid replacement requests with the values they store."""
    return validated.filter(F.col("reason").isNull()).select(
        *keep,
        "seq",
        F.col("expense_id").alias("id"),
        *_new_row(F.col("cost_value"), F.col("date_value"), F.col("category_text"), rules.stored_description()),
    )


def _ids(ledger: DataFrame) -> DataFrame:
    return ledger.select("id", F.lit(True).alias("_known"))


def update_outcomes(validated: DataFrame, ledger: DataFrame) -> DataFrame:
    """updated / not_found for valid requests, rejected with a reason otherwise."""
    joined = validated.select("seq", "expense_id", "reason").join(
        _ids(ledger).withColumnRenamed("id", "expense_id"), "expense_id", "left"
    )
    status = F.when(F.col("reason").isNotNull(), F.lit(REJECTED)).when(
        F.col("_known"), F.lit(UPDATED)
    ).otherwise(F.lit(NOT_FOUND))
    return joined.select("seq", "expense_id", status.alias("status"), "reason")


def apply_updates(ledger: DataFrame, valid_puts: DataFrame) -> DataFrame:
    """Ledger with each id replaced by its last valid request (largest seq).

    The last request per id is a partial-then-final ``max_by`` aggregate, so a
    much-updated id never gathers its requests in one task.  Unknown ids
    match no row and insert nothing.
    """
    value = F.struct("cost", "date", "category", "description")
    last = spread(valid_puts).groupBy("id").agg(F.max_by(value, F.col("seq")).alias("_new"))
    joined = ledger.join(last, "id", "left")
    hit = F.col("_new").isNotNull()
    return joined.select(
        "id",
        *[F.when(hit, F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c) for c in ("cost", "date", "category", "description")],
    )


# ---------------------------------------------------------------- deletes and lookups


def delete_outcomes(deletes: DataFrame, ledger: DataFrame) -> DataFrame:
    """deleted for the earliest request naming each ledger id, not_found otherwise."""
    first = deletes.groupBy("expense_id").agg(F.min("seq").alias("_first"))
    known = first.join(_ids(ledger).withColumnRenamed("id", "expense_id"), "expense_id")
    joined = deletes.select("seq", "expense_id").join(known, "expense_id", "left")
    status = F.when(F.col("_known") & (F.col("seq") == F.col("_first")), F.lit(DELETED)).otherwise(
        F.lit(NOT_FOUND)
    )
    return joined.select("seq", "expense_id", status.alias("status"))


def lookup_answers(lookups: DataFrame, ledger: DataFrame) -> DataFrame:
    """One answer per lookup: the row's values when the id exists."""
    rows = ledger.select(
        F.col("id").alias("expense_id"), F.lit(True).alias("_hit"), "cost", "date", "category", "description"
    )
    joined = lookups.select("seq", "expense_id").join(rows, "expense_id", "left")
    return joined.select(
        "seq", "expense_id", F.coalesce(F.col("_hit"), F.lit(False)).alias("found"),
        "cost", "date", "category", "description",
    )


# ---------------------------------------------------------------- summaries


def _zfill2(text: Column) -> Column:
    """Left-pad a one-character text to two with '0' (after a sign)."""
    return F.when(
        F.length(text) == 1,
        F.when(text.isin("+", "-"), F.concat(text, F.lit("0"))).otherwise(F.concat(F.lit("0"), text)),
    ).otherwise(text)


def summary_period(requests: DataFrame) -> DataFrame:
    """Add ``_missing`` and the text period (``_yy``, ``_mm``) a request asks for."""
    missing = F.col("month").isNull() | (F.col("month") == "") | F.col("year").isNull() | (F.col("year") == "")
    return requests.select(
        "seq", missing.alias("_missing"), F.col("year").alias("_yy"), _zfill2(F.col("month")).alias("_mm")
    )


def ledger_month_sums(ledger: DataFrame) -> DataFrame:
    """(_yy, _mm, category, total, n) with the period as the ledger's date text."""
    return ledger.groupBy(
        F.date_format("date", "yyyy").alias("_yy"), F.date_format("date", "MM").alias("_mm"), "category"
    ).agg(money.exact_sum(F.col("cost")).alias("total"), F.count(F.lit(1)).alias("n"))


def summary_answers(periods: DataFrame, sums: DataFrame) -> DataFrame:
    """Category totals and the overall total per request.

    ``sums`` holds at most eight rows per month, so each request meets at most
    eight rows and collects at most eight entries.
    """
    present = periods.filter(~F.col("_missing"))
    joined = present.join(sums.filter(F.col("n") > 0), ["_yy", "_mm"], "left")
    entry = F.when(
        F.col("category").isNotNull(),
        F.struct("category", money.as_double(F.col("total")).alias("total_cost")),
    )
    answered = joined.groupBy("seq").agg(
        F.sort_array(F.collect_list(entry)).alias("category_totals"),
        money.as_double(money.add_up(F.col("total"))).alias("overall_total"),
    ).select("seq", F.lit(OK).alias("status"), "category_totals", "overall_total")
    missing = periods.filter(F.col("_missing")).select(
        "seq",
        F.lit(MISSING_PERIOD).alias("status"),
        F.lit(None).cast("array<struct<category:string,total_cost:double>>").alias("category_totals"),
        F.lit(None).cast("double").alias("overall_total"),
    )
    return answered.unionByName(missing)


# ---------------------------------------------------------------- outputs


def lasting_ledger(spark: SparkSession, root: str, path: str | None = None) -> LedgerStore:
    """The ledger at ``path``, or a new one in the work folder; both start from the snapshot under ``root``."""
    session.prepare(spark)
    return LedgerStore(spark, path or f"{session.new_work_dir(spark, 'ledger')}/lasting", L.snapshot_path(root))


def _outcome_rows(validated: DataFrame, numbered: DataFrame) -> DataFrame:
    created = numbered.select("seq", F.lit(CREATED).alias("status"), _null("string").alias("reason"), "id")
    rejected = validated.filter(F.col("reason").isNotNull()).select(
        "seq", F.lit(REJECTED).alias("status"), "reason", _null("bigint").alias("id")
    )
    return created.unionByName(rejected)


def insert_rows(ledger_max: int, candidates: DataFrame) -> DataFrame:
    """Number new rows after the snapshot's largest id, in (seq, pos) order."""
    return sequence.assign_ids(candidates, ["seq", "pos"], ledger_max)


# ---------------------------------------------------------------- jobs


JUDGED = [
    "seq", "pos", "received_at", "expense_id", "batch_size", "disposition", "reason",
    "cost_value", "date_value", "category_text", "description_kind", "description_value",
]


def judged(parsed: DataFrame) -> DataFrame:
    """Parsed requests, materialised once with only what applying them takes: no bodies and raw fields."""
    return session.reliable_checkpoint(parsed.select(*[c for c in parsed.columns if c in JUDGED]))


def validated_posts(spark: SparkSession, root: str) -> DataFrame:
    """Parsed and judged posts, materialised once.

    The checkpoint parses each body once for every later use (outcomes,
    quarantine, ids) and keeps filters on the reason from being rewritten
    into the whole rule expression.
    """
    session.prepare(spark)
    return session.reliable_checkpoint(parse_posts(Q.read_requests(spark, root, "expense_posts")))


def validated_forms(spark: SparkSession, root: str) -> DataFrame:
    session.prepare(spark)
    return session.reliable_checkpoint(validate_forms(Q.read_requests(spark, root, "form_submissions")))


def _parsed_posts(spark: SparkSession, root: str) -> DataFrame:
    """Parsed posts for one read: only the fields a job asks for are extracted."""
    session.prepare(spark)
    return rules.with_values(R.parse_records(Q.read_requests(spark, root, "expense_posts")))


def run_json_records_read(spark, root):
    return post_records(_parsed_posts(spark, root))


def run_date_parse(spark, root):
    return date_parse(_parsed_posts(spark, root))


def run_date_from_epoch(spark, root):
    return date_from_epoch(_parsed_posts(spark, root))


def run_date_normalize(spark, root):
    return date_normalize(_parsed_posts(spark, root))


def run_cost_coerce(spark, root):
    return cost_coerce(_parsed_posts(spark, root))


def run_post_field_checks(spark, root):
    return post_field_checks(_parsed_posts(spark, root))


def run_rejected_posts(spark, root):
    """Quarantine of rejected posts, exactly as received, written as a table."""
    v = validated_posts(spark, root)
    rejected = v.filter(F.col("reason").isNotNull()).select("seq", "received_at", "body", "reason")
    path = f"{session.new_work_dir(spark, 'rejected_posts')}/rejected_posts"
    rejected.write.parquet(path)
    return spark.read.schema(rejected.schema).parquet(path)


def run_add_expense_requests(spark, root, path=None, run="expense_posts"):
    """Apply single inserts: outcomes, quarantine and the ledger's new rows."""
    store = lasting_ledger(spark, root, path)
    if store.run_named(run) is None:
        v = validated_posts(spark, root)
        numbered = session.reliable_checkpoint(insert_rows(store.last.last_id, post_inserts(v)))
        rejected = v.filter(F.col("reason").isNotNull()).select("seq", "received_at", "body", "reason")
        apply_requests(store, run, numbered, reports={"outcomes": _outcome_rows(v, numbered), "rejected": rejected})
    return store.report(run, "outcomes")


def run_form_submission_requests(spark, root, path=None, run="form_submissions"):
    store = lasting_ledger(spark, root, path)
    if store.run_named(run) is None:
        v = validated_forms(spark, root)
        numbered = session.reliable_checkpoint(insert_rows(store.last.last_id, form_inserts(v)))
        apply_requests(store, run, numbered, reports={"outcomes": _outcome_rows(v, numbered)})
    return store.report(run, "outcomes")


def parsed_bulk(spark, root):
    session.prepare(spark)
    return judged(parse_bulk(Q.read_requests(spark, root, "bulk_posts")))


def _bulk_elements(spark: SparkSession, root: str) -> DataFrame:
    """Batch elements for one read: nothing is stored, and only the fields a job asks for are extracted."""
    session.prepare(spark)
    return parse_bulk(Q.read_requests(spark, root, "bulk_posts"))


def run_json_batch_explode(spark, root):
    return batch_explode(_bulk_elements(spark, root))


def run_bulk_row_dispositions(spark, root):
    return bulk_row_dispositions(_bulk_elements(spark, root))


def run_bulk_expense_requests(spark, root, path=None, run="bulk_posts"):
    store = lasting_ledger(spark, root, path)
    if store.run_named(run) is None:
        parsed = parsed_bulk(spark, root)
        status = batch_status(parsed)
        numbered = session.reliable_checkpoint(insert_rows(store.last.last_id, bulk_inserts(parsed, status)))
        apply_requests(store, run, numbered, reports={"outcomes": bulk_outcomes(status, numbered)})
    return store.report(run, "outcomes")


def all_inserts(spark: SparkSession, root: str) -> DataFrame:
    """Accepted inserts of posts, forms and batches as candidate rows (seq, pos, ...)."""
    session.prepare(spark)
    posts = post_inserts(validated_posts(spark, root))
    forms = form_inserts(validated_forms(spark, root))
    parsed = parsed_bulk(spark, root)
    batches = bulk_inserts(parsed, batch_status(parsed))
    return posts.unionByName(forms).unionByName(batches)


def run_ledger_after_inserts(spark, root, path=None, run="inserts"):
    store = lasting_ledger(spark, root, path)
    if store.run_named(run) is None:
        apply_requests(store, run, session.reliable_checkpoint(insert_rows(store.last.last_id, all_inserts(spark, root))))
    return store.read()


def validated_puts(spark, root):
    session.prepare(spark)
    return judged(parse_puts(Q.read_requests(spark, root, "expense_puts")))


def run_update_expense_requests(spark, root, path=None, run="expense_puts"):
    store = lasting_ledger(spark, root, path)
    if store.run_named(run) is None:
        v = validated_puts(spark, root)
        known = session.reliable_checkpoint(store.find(v.select(F.col("expense_id").alias("id")).distinct()))
        apply_requests(store, run, puts=valid_put_values(v), reports={"outcomes": update_outcomes(v, known)})
    return store.report(run, "outcomes")


def run_ledger_after_updates(spark, root, path=None, run="expense_puts"):
    store = lasting_ledger(spark, root, path)
    run_update_expense_requests(spark, root, store.path, run)
    store.refresh()
    return store.read()


def run_delete_expense_requests(spark, root, path=None, run="expense_deletes"):
    store = lasting_ledger(spark, root, path)
    if store.run_named(run) is None:
        deletes = session.reliable_checkpoint(Q.read_requests(spark, root, "expense_deletes"))
        named = deletes.select("seq", F.col("expense_id").alias("id"))
        known = session.reliable_checkpoint(store.find(named.select("id").distinct()))
        apply_requests(store, run, deletes=named, reports={"outcomes": delete_outcomes(deletes, known)})
    return store.report(run, "outcomes")


def run_ledger_after_deletes(spark, root, path=None, run="expense_deletes"):
    store = lasting_ledger(spark, root, path)
    run_delete_expense_requests(spark, root, store.path, run)
    store.refresh()
    return store.read()


def run_get_expense_requests(spark, root):
    session.prepare(spark)
    return lookup_answers(Q.read_requests(spark, root, "expense_lookups"), snapshot(spark, root))


def run_summary_request_answers(spark, root):
    session.prepare(spark)
    periods = summary_period(Q.read_requests(spark, root, "summary_requests"))
    return summary_answers(periods, ledger_month_sums(snapshot(spark, root)))


# ---------------------------------------------------------------- plain SQL
# Plain SQL statements for the jobs that need no JSON parsing, over tables
# named as the logs; the tests check the DataFrame plans against them.

LOOKUP_ANSWERS_SQL = """
WITH l AS (SELECT DISTINCT seq, expense_id FROM expense_lookups)
SELECT l.seq, l.expense_id, e.id IS NOT NULL AS found, e.cost, e.date, e.category, e.description
FROM l LEFT JOIN expense_ledger e ON e.id = l.expense_id
"""

DELETE_OUTCOMES_SQL = """
WITH d AS (SELECT DISTINCT seq, expense_id FROM expense_deletes),
first_delete AS (SELECT expense_id, MIN(seq) AS s FROM d GROUP BY expense_id)
SELECT d.seq, d.expense_id,
       CASE WHEN d.seq = f.s AND d.expense_id IN (SELECT id FROM expense_ledger)
            THEN 'deleted' ELSE 'not_found' END AS status
FROM d JOIN first_delete f USING (expense_id)
"""

LEDGER_AFTER_DELETES_SQL = """
SELECT id, cost, date, category, description FROM expense_ledger
WHERE id NOT IN (SELECT expense_id FROM expense_deletes)
"""
