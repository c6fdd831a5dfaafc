"""Validation rules for incoming expenses, as column expressions.

Every request path has its own rule order and the first failing rule names
the reason.  The rules work on the typed raw fields produced by
:mod:`ledgerflow.sources.json_records` (``<field>_kind``, ``<field>_num``,
``<field>_text``), so they run inside whole-stage code generation with no
Python in the data path.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow import schema as S
from ledgerflow.functions import dates, money
from ledgerflow.functions import json_fields as J

_MISSING = (J.ABSENT, J.NULL)


def _first_failure(checks: list[tuple[Column, str]]) -> Column:
    """Reason of the first failing check, NULL when all pass."""
    chain = None
    for failed, reason in checks:
        cond = F.coalesce(failed, F.lit(False))
        chain = F.when(cond, F.lit(reason)) if chain is None else chain.when(cond, F.lit(reason))
    return chain.otherwise(F.lit(None).cast("string"))


def check_required() -> Column:
    """cost, date and category all present and not JSON null."""
    return reduce(lambda a, b: a & b, [~F.col(f"{k}_kind").isin(*_MISSING) for k in ("cost", "date", "category")])


def stored_description() -> Column:
    """Description as stored: text as sent, a non-string as its JSON text,
    absent as '' and null as NULL."""
    return F.when(F.col("description_kind") == J.ABSENT, F.lit("")).otherwise(F.col("description_value"))


def check_description(desc: Column) -> Column:
    """1 to 25 code points, untrimmed (a single space passes); NULL fails."""
    return F.coalesce(F.length(desc).between(1, S.MAX_DESCRIPTION_CHARS), F.lit(False))


def check_category(category_text: Column) -> Column:
    """Exactly one of the eight categories (case and spaces significant)."""
    return F.coalesce(category_text.isin(*S.CATEGORIES), F.lit(False))


def cost_value() -> Column:
    """Sent cost as a finite DOUBLE, or NULL."""
    return money.coerce(F.col("cost_kind"), F.col("cost_num"), F.col("cost_text"))


def check_cost_range(cost: Column) -> Column:
    """A usable amount: a finite number below the upper bound."""
    return F.coalesce(cost < F.lit(S.COST_UPPER_BOUND), F.lit(False))


def check_cost(cost: Column) -> Column:
    """Strictly positive and below the upper bound."""
    return check_cost_range(cost) & F.coalesce(cost > 0, F.lit(False))


def date_value() -> Column:
    return dates.normalize(F.col("date_kind"), F.col("date_num"), F.col("date_text"))


def with_values(df):
    """Add the normalised ``cost_value``, ``date_value`` and ``description_value``."""
    return df.select(
        "*",
        description_value().alias("description_value"),
        cost_value().alias("cost_value"),
        date_value().alias("date_value"),
    )


def description_value() -> Column:
    """Description as text: the decoded string, or a non-string's JSON text."""
    return F.when(F.col("description_kind") == J.STRING, F.col("description_text")).otherwise(
        F.col("description_json")
    )


def strict_reason(malformed: Column) -> Column:
    """First failing rule of a single insert (``add_expense_requests`` order)."""
    desc = stored_description()
    cost = F.col("cost_value")
    return _first_failure(
        [
            (malformed, S.MALFORMED_BODY),
            (~check_required(), S.MISSING_REQUIRED),
            (F.length(desc) > S.MAX_DESCRIPTION_CHARS, S.DESCRIPTION_TOO_LONG),
            (desc.isNull() | (desc == ""), S.DESCRIPTION_EMPTY),
            (~F.col("date_kind").isin(J.STRING, J.NUMBER), S.INVALID_DATE_TYPE),
            (F.col("date_value").isNull(), S.INVALID_DATE),
            (~check_cost_range(cost), S.INVALID_COST),
            (~(cost > 0), S.COST_NOT_POSITIVE),
            (~check_category(F.col("category_text")), S.INVALID_CATEGORY),
        ]
    )


def update_reason(malformed: Column) -> Column:
    """First failing rule of a replacement: the strict rules without the description ones."""
    cost = F.col("cost_value")
    return _first_failure(
        [
            (malformed, S.MALFORMED_BODY),
            (~check_required(), S.MISSING_REQUIRED),
            (~F.col("date_kind").isin(J.STRING, J.NUMBER), S.INVALID_DATE_TYPE),
            (F.col("date_value").isNull(), S.INVALID_DATE),
            (~check_cost_range(cost), S.INVALID_COST),
            (~(cost > 0), S.COST_NOT_POSITIVE),
            (~check_category(F.col("category_text")), S.INVALID_CATEGORY),
        ]
    )


# Batch element dispositions.
KEPT, SKIPPED, FATAL = "kept", "skipped", "fatal"


def bulk_disposition() -> Column:
    """STRUCT(disposition, reason) of one batch element.

    Elements missing a field or with an impossible date string are skipped;
    a non-object, a non-string date, a bad cost or category is fatal to the
    whole batch.  The description is never judged.
    """
    cost = F.col("cost_value")
    checks = [
        (F.col("element_kind") != J.OBJECT, FATAL, S.INVALID_RECORD),
        (~check_required(), SKIPPED, S.MISSING_REQUIRED),
        (F.col("date_kind") != J.STRING, FATAL, S.INVALID_DATE_TYPE),
        (F.col("date_value").isNull(), SKIPPED, S.INVALID_DATE),
        (~check_cost_range(cost), FATAL, S.INVALID_COST),
        (~(cost > 0), FATAL, S.COST_NOT_POSITIVE),
        (~check_category(F.col("category_text")), FATAL, S.INVALID_CATEGORY),
    ]
    chain = None
    for failed, disp, reason in checks:
        cond = F.coalesce(failed, F.lit(False))
        val = F.struct(F.lit(disp).alias("disposition"), F.lit(reason).alias("reason"))
        chain = F.when(cond, val) if chain is None else chain.when(cond, val)
    kept = F.struct(F.lit(KEPT).alias("disposition"), F.lit(None).cast("string").alias("reason"))
    return chain.otherwise(kept)


def form_reason() -> Column:
    """First failing rule of an entry-form submission.

    Empty text or a zero cost counts as missing; then the single-insert rules
    apply to the submitted values, the date read as a date string.
    """
    desc, cost, cat, dv = F.col("description"), F.col("cost"), F.col("category"), F.col("date_value")
    return _first_failure(
        [
            (desc.isNull() | (desc == "") | cost.isNull() | (cost == 0) | cat.isNull() | (cat == ""), S.MISSING_FIELDS),
            (dv.isNull() | (dv == ""), S.MISSING_DATE),
            (F.length(desc) > S.MAX_DESCRIPTION_CHARS, S.DESCRIPTION_TOO_LONG),
            (dates.parse_ymd(dv).isNull(), S.INVALID_DATE),
            (~check_cost_range(money._finite(cost)), S.INVALID_COST),
            (~(cost > 0), S.COST_NOT_POSITIVE),
            (~check_category(cat), S.INVALID_CATEGORY),
        ]
    )
