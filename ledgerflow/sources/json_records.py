"""JSON request bodies to typed raw fields.

A record is a JSON object of which four keys are read: ``cost``, ``date``,
``category`` and ``description`` (exact, case-sensitive; other keys mean
nothing).  For each key the raw fields keep its JSON kind (absent, null,
number, string, boolean, array, object), its number when it is a number and
its decoded text when it is a string, so later rules can tell an absent value
from a null one and a numeric string from a number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions import json_fields as J

RECORD_KEYS = ("cost", "date", "category", "description")

RAW_COLUMNS = [
    "cost_kind",
    "cost_num",
    "cost_text",
    "date_kind",
    "date_num",
    "date_text",
    "category_kind",
    "category_text",
    "description_kind",
    "description_text",
]


def _record_fields(df: DataFrame, record: str) -> DataFrame:
    """Add the raw fields of the variant column ``record`` (NULL for non-objects).

    The work is split over three projections (field variants, kinds, values)
    so each field is extracted once and the later expressions refer to
    columns; this keeps the generated code small enough for whole-stage
    code generation.
    """
    keep = [c for c in df.columns if c != record]
    fields = df.select(
        *keep, *[J.field(F.col(record), k).alias(f"_f_{k}") for k in RECORD_KEYS]
    )
    kinds = fields.select(
        "*", *[J.type_name(F.col(f"_f_{k}")).alias(f"_t_{k}") for k in RECORD_KEYS]
    ).select(
        "*", *[J.marker(F.col(f"_f_{k}"), F.col(f"_t_{k}")).alias(f"_m_{k}") for k in RECORD_KEYS]
    ).select(
        "*", *[J.kind(F.col(f"_f_{k}"), F.col(f"_m_{k}"), F.col(f"_t_{k}")).alias(f"{k}_kind") for k in RECORD_KEYS]
    )
    values = []
    for k in RECORD_KEYS:
        v, kd, m = F.col(f"_f_{k}"), F.col(f"{k}_kind"), F.col(f"_m_{k}")
        if k in ("cost", "date"):
            values.append(J.number(v, kd, m).alias(f"{k}_num"))
        values.append(J.string(v, kd).alias(f"{k}_text"))
        if k == "description":
            values.append(J.text(v, kd, m).alias("description_json"))
    out = kinds.select("*", *values)
    return out.drop(*[f"_{p}_{k}" for k in RECORD_KEYS for p in "fmt"])


def parse_records(df: DataFrame, body: str = "body") -> DataFrame:
    """Add ``malformed`` and the raw fields of a JSON-object body.

    ``malformed`` is true when the body is not a JSON object (invalid JSON,
    empty, an array, a string, a number or null); its fields are absent.
    """
    parsed = J.parse_into(df, body, "_v")
    marked = parsed.select("*", (~J.is_object(F.col("_v"))).alias("malformed"))
    record = marked.select(
        *[c for c in marked.columns if c != "_v"], F.when(~F.col("malformed"), F.col("_v")).alias("_record")
    )
    return _record_fields(record, "_record")


def parse_batches(df: DataFrame, body: str = "body") -> DataFrame:
    """Batch bodies to element rows, keeping every batch.

    Adds ``batch_size`` (element count of a JSON-array body, NULL for any
    other body) and one row per element in array order with ``pos`` from 0,
    ``element_kind`` and the raw fields of object elements.  A batch whose body
    is not a non-empty array keeps one row with NULL ``pos``, so batch-level
    outcomes and element rows come from one parse.  The body itself is left
    out: it would be repeated for every element.
    """
    parsed = J.parse_into(df, body, "_v")
    keep = [c for c in df.columns if c != body]
    parsed = parsed.select(*keep, J.as_array(F.col("_v")).alias("_elements"))
    exploded = parsed.select(
        *keep,
        F.when(F.col("_elements").isNotNull(), F.array_size("_elements")).alias("batch_size"),
        F.posexplode_outer("_elements").alias("pos", "_element"),
    )
    marked = exploded.select("*", J.marker(F.col("_element")).alias("_m"))
    kinded = marked.select(
        *[c for c in marked.columns if c not in ("_element", "_m")],
        F.when(F.col("pos").isNotNull(), J.kind(F.col("_element"), F.col("_m"))).alias("element_kind"),
        F.col("_element"),
    )
    record = kinded.select(
        *[c for c in kinded.columns if c != "_element"],
        F.when(F.col("element_kind") == J.OBJECT, F.col("_element")).alias("_record"),
    )
    return _record_fields(record, "_record")
