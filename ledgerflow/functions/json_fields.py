"""Typed access to loosely typed JSON request bodies.

Bodies are parsed once into Spark's VARIANT type.  Spark's parser is strict
JSON; request bodies may also carry the non-standard number literals ``NaN``,
``Infinity`` and ``-Infinity``.  Bodies that fail the strict parse are parsed
again with those bare literals turned into marker strings, which
:func:`kind` and :func:`number` read back as numbers.  Duplicate keys keep
their last value (``spark.sql.variant.allowDuplicateKeys``, set by
:func:`ledgerflow.session.prepare`).
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# New in every run, so that no request body can hold it.
_END_MARK = uuid.uuid4().hex
# A NUL character cannot appear unescaped in JSON text, so a decoded string
# that starts with it can only come from the rewrite below.
_MARK = "\u0000"
_NONFINITE = {"NaN": float("nan"), "Infinity": float("inf"), "-Infinity": float("-inf")}
# A bare non-finite literal in value position (after ':' '[' or ',', before
# ',' ']' or '}') and outside any string literal: the rest of the text must
# split into plain characters and complete string literals.
_BARE_NONFINITE = (
    r"([:\[,]\s*+)(-?Infinity|NaN)(?=\s*+[,\]}])"
    r'(?=(?:[^"\\]++|\\.|"(?:[^"\\]++|\\.)*+")*+$)'
)

ABSENT, NULL, NUMBER, STRING, BOOLEAN, ARRAY, OBJECT = (
    "absent",
    "null",
    "number",
    "string",
    "boolean",
    "array",
    "object",
)


def _wrap(text: Column) -> Column:
    """Spark's parser stops after the first value and ignores what follows, so
    a text is parsed inside ``[text,"<end mark>"]``: it is one JSON value only
    if the mark is that array's second element.  A text can close the array
    itself or add elements, but it cannot know the mark."""
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END_MARK}"]')))


def _unwrap(arr: Column) -> Column:
    whole = F.try_variant_get(arr, "$[1]", "string") == _END_MARK
    return F.when(whole, F.variant_get(arr, "$[0]", "variant"))


def parse(body: Column) -> Column:
    """VARIANT of a JSON text, or NULL when it is not one JSON value.

    JSON ``null`` gives a variant null, not SQL NULL.  The relaxed second
    parse only runs for texts the strict parse refused.
    """
    strict = _unwrap(_wrap(body))
    relaxed = _unwrap(_wrap(F.regexp_replace(body, _BARE_NONFINITE, '$1"\\\\u0000$2"')))
    return F.coalesce(strict, relaxed)


def parse_into(df: DataFrame, body: str, out: str) -> DataFrame:
    """Add column ``out``: :func:`parse` of column ``body``, staged so the
    strict parse runs once per row."""
    wrapped = df.select("*", _wrap(F.col(body)).alias("_wrapped"))
    strict = wrapped.select("*", _unwrap(F.col("_wrapped")).alias("_strict")).drop("_wrapped")
    relaxed = _unwrap(_wrap(F.regexp_replace(F.col(body), _BARE_NONFINITE, '$1"\\\\u0000$2"')))
    return strict.select(
        "*", F.when(F.col("_strict").isNull(), relaxed).otherwise(F.col("_strict")).alias(out)
    ).drop("_strict")


def field(value: Column, key: str) -> Column:
    """The variant under an object key; SQL NULL when absent or not an object."""
    return F.variant_get(value, f"$.{key}", "variant")


def marker(value: Column, value_type: Column | None = None) -> Column:
    """The non-finite literal a marker string stands for ('NaN', ...), else NULL.

    With ``value_type`` (see :func:`type_name`) only strings are decoded.
    """
    if value_type is None:
        text = F.try_variant_get(value, "$", "string")
    else:
        text = F.when(value_type == "STRING", F.variant_get(value, "$", "string"))
    return F.when(text.isin(*[_MARK + k for k in _NONFINITE]), F.substring(text, 2, 16))


def type_name(value: Column) -> Column:
    """Spark's type name of a variant value ('STRING', 'OBJECT<...>', 'VOID', ...)."""
    return F.schema_of_variant(value)


def kind(value: Column, value_marker: Column, value_type: Column | None = None) -> Column:
    """JSON kind of a variant: absent, null, number, string, boolean, array, object.

    ``value_type`` is :func:`type_name` of the value when already computed.
    """
    t = F.schema_of_variant(value) if value_type is None else value_type
    return (
        F.when(value.isNull(), F.lit(ABSENT))
        .when(F.is_variant_null(value), F.lit(NULL))
        .when(value_marker.isNotNull(), F.lit(NUMBER))
        .when(t == "STRING", F.lit(STRING))
        .when(t == "BOOLEAN", F.lit(BOOLEAN))
        .when(t.startswith("ARRAY"), F.lit(ARRAY))
        .when(t.startswith("OBJECT"), F.lit(OBJECT))
        .otherwise(F.lit(NUMBER))
    )


def number(value: Column, value_kind: Column, value_marker: Column) -> Column:
    """DOUBLE of a number-kind variant (NaN and infinities included), else NULL."""
    nonfinite = (
        F.when(value_marker == "NaN", F.lit(float("nan")))
        .when(value_marker == "Infinity", F.lit(float("inf")))
        .when(value_marker == "-Infinity", F.lit(float("-inf")))
    )
    return F.when(value_kind == NUMBER, F.coalesce(nonfinite, F.variant_get(value, "$", "double")))


def string(value: Column, value_kind: Column) -> Column:
    """Decoded text of a string-kind variant, else NULL."""
    return F.when(value_kind == STRING, F.variant_get(value, "$", "string"))


def text(value: Column, value_kind: Column, value_marker: Column) -> Column:
    """A field as text: strings decoded, other values as their JSON text."""
    return (
        F.when(value_kind == STRING, F.variant_get(value, "$", "string"))
        .when(value_kind.isin(ABSENT, NULL), F.lit(None).cast("string"))
        .when(value_marker.isNotNull(), value_marker)
        .otherwise(F.to_json(value))
    )


def is_object(value: Column) -> Column:
    """True for a JSON object, false for anything else or NULL."""
    return F.coalesce(F.schema_of_variant(value).startswith("OBJECT"), F.lit(False))


def as_array(value: Column) -> Column:
    """ARRAY<VARIANT> of a JSON array, else NULL."""
    return F.try_variant_get(value, "$", "array<variant>")
