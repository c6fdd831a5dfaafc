"""Costs: coercion of sent values, exact sums and currency text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.functions import json_fields as J

# Decimal number text: optional sign, digits with optional fraction (or a
# bare fraction), optional exponent.
_NUMERIC_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _trim_spaces(text: Column) -> Column:
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def numeric_text(text: Column) -> Column:
    """DOUBLE of a decimal number text (surrounding spaces allowed), else NULL."""
    trimmed = _trim_spaces(text)
    return F.when(trimmed.rlike(_NUMERIC_TEXT), trimmed.try_cast("double"))


def _finite(x: Column) -> Column:
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


def coerce(cost_kind: Column, cost_num: Column, cost_text: Column) -> Column:
    """A sent cost as a finite DOUBLE: JSON numbers and numeric text; else NULL."""
    raw = F.when(cost_kind == J.NUMBER, cost_num).when(
        cost_kind == J.STRING, numeric_text(cost_text)
    )
    return _finite(raw)


# Sums are carried in two parts, whole units and the fraction, so that very
# large and very small costs add up without rounding, in whatever order.
AMOUNT_TYPE = "struct<units:decimal(38,0),fraction:decimal(38,18)>"
_MAX_WITH_FRACTION = 1e15


def exact(cost: Column, sign: Column | int = 1) -> Column:
    """A cost below 10^38, times 1 or -1, as an amount (AMOUNT_TYPE), to eighteen decimal places."""
    small = F.when(F.abs(cost) < _MAX_WITH_FRACTION, cost).cast("decimal(38,18)")
    units = F.coalesce(F.floor(small).cast("decimal(38,0)"), F.when(small.isNull(), cost).cast("decimal(38,0)"))
    fraction = F.coalesce(small - F.floor(small), F.lit(0))
    # A product would lose places after the point; a change of sign keeps them.
    parts = {"units": units, "fraction": fraction}
    return F.struct(*[F.when(F.lit(sign) < 0, -x).otherwise(x).alias(part) for part, x in parts.items()]).cast(AMOUNT_TYPE)


def add_up(amounts: Column) -> Column:
    """Aggregate: the sum of amounts, zero over no rows."""
    parts = [F.coalesce(F.sum(amounts[part]), F.lit(0)).alias(part) for part in ("units", "fraction")]
    return F.struct(*parts).cast(AMOUNT_TYPE)


def exact_sum(cost: Column) -> Column:
    """Aggregate: the sum of costs as an amount; the same whatever the partitioning."""
    return add_up(exact(cost))


def as_double(amount: Column) -> Column:
    return amount["units"].cast("double") + amount["fraction"].cast("double")


def total(cost: Column) -> Column:
    """Sum of costs as a DOUBLE, for costs of any size.

    The part of each cost that fits a decimal is summed exactly; what that
    leaves over (digits after the twelfth place, huge costs) is summed beside it.
    """
    fitting = cost.try_cast("decimal(28,12)")
    rest = cost - F.coalesce(fitting.cast("double"), F.lit(0.0))
    return F.coalesce(F.sum(fitting).cast("double"), F.lit(0.0)) + F.sum(rest)


def amount_text(amount: Column) -> Column:
    """'$' and an amount of zero or more, rounded half up to two decimals, no separators."""
    cents = F.round(amount["fraction"], 2)
    units = amount["units"] + F.floor(cents)
    return F.concat(F.lit("$"), units.cast("decimal(38,0)").cast("string"), F.substring((cents - F.floor(cents)).cast("decimal(3,2)").cast("string"), 2, 3))


def currency_text(cost: Column) -> Column:
    """A single cost as currency text."""
    return amount_text(exact(cost))
