"""Date parsing, epoch conversion and reporting periods."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.functions import json_fields as J

# Four ASCII digits (not 0000), '-', one or two digits, '-', one or two digits,
# and nothing else.
_YMD = r"^(?!0000)([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})\z"
# Day numbers (days since 1970-01-01) of 0001-01-01 and 9999-12-31.
_FIRST_DAY = -719162
_LAST_DAY = 2932896
_SECONDS_PER_DAY = 86400.0


def parse_ymd(text: Column) -> Column:
    """DATE of a 'YYYY-M-D' text, or NULL.

    Month and day may be unpadded ('2025-3-7' is 2025-03-07).  Impossible
    dates, other layouts, surrounding spaces, time suffixes and non-ASCII
    digits give NULL.  The shape is checked by pattern, then the padded text
    goes through Spark's strict ``try_to_date``, so no input raises an error.
    """
    shaped = F.coalesce(text.rlike(_YMD), F.lit(False))
    padded = F.concat_ws(
        "-",
        F.regexp_extract(text, _YMD, 1),
        F.lpad(F.regexp_extract(text, _YMD, 2), 2, "0"),
        F.lpad(F.regexp_extract(text, _YMD, 3), 2, "0"),
    )
    return F.when(shaped, F.try_to_date(padded, "yyyy-MM-dd"))


def from_epoch(seconds: Column) -> Column:
    """UTC calendar DATE of an epoch-seconds DOUBLE, or NULL.

    Fractions count and negative values fall before 1970 (-0.5 is
    1969-12-31).  Dates outside years 1 to 9999 (such as millisecond epochs)
    and NaN or infinite values give NULL.
    """
    day = F.floor(seconds / F.lit(_SECONDS_PER_DAY))
    ok = ~F.isnan(seconds) & (day >= _FIRST_DAY) & (day <= _LAST_DAY)
    return F.when(ok, F.date_from_unix_date(F.when(ok, day).cast("int")))


def normalize(date_kind: Column, date_num: Column, date_text: Column) -> Column:
    """Parse a sent date by its JSON kind: text as year-month-day, numbers as epochs."""
    return F.when(date_kind == J.STRING, parse_ymd(date_text)).when(
        date_kind == J.NUMBER, from_epoch(date_num)
    )


def year_month(date: Column) -> Column:
    """INT year * 100 + month, the reporting period of a date."""
    return F.year(date) * 100 + F.month(date)


def period_text(date: Column) -> Column:
    """'YYYY-MM' of a date, four-digit year and zero-padded month."""
    return F.date_format(date, "yyyy-MM")


def month_first_day(year: Column, month: Column) -> Column:
    return F.make_date(year, month, F.lit(1))


def distribution_title(year: Column, month: Column) -> Column:
    """Chart title for a period; no suffix when the period is absent."""
    base = F.lit("Expense Distribution")
    return F.when(
        year.isNull() | month.isNull(), base
    ).otherwise(
        F.concat(base, F.lit(" - "), F.date_format(month_first_day(year, month), "MMMM yyyy"))
    )
