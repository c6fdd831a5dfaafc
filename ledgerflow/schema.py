"""Schemas, categories and reason codes shared by every job."""

from pyspark.sql import types as T

# The closed, case-sensitive set of expense categories a ledger row may carry.
CATEGORIES = (
    "Rent/Mortgage",
    "Utilities",
    "Gas",
    "Food",
    "Entertainment",
    "Savings",
    "Insurance",
    "Other",
)

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("cost", T.DoubleType(), False),
        T.StructField("date", T.DateType(), False),
        T.StructField("category", T.StringType(), False),
        T.StructField("description", T.StringType(), True),
    ]
)
LEDGER_COLUMNS = [f.name for f in LEDGER_SCHEMA.fields]
LEDGER_DDL = "id BIGINT, cost DOUBLE, date DATE, category STRING, description STRING"

# A snapshot from elsewhere, not yet checked; ``line`` numbers its rows.
RAW_SNAPSHOT_DDL = f"line BIGINT, {LEDGER_DDL}"

# Request logs as they arrive.  Every log carries a unique arrival sequence
# ``seq``; rows sharing a ``seq`` are redelivered copies of one request.
POSTS_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType(), False),
        T.StructField("received_at", T.TimestampType(), False),
        T.StructField("body", T.StringType(), False),
    ]
)
BULK_SCHEMA = POSTS_SCHEMA
PUTS_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType(), False),
        T.StructField("received_at", T.TimestampType(), False),
        T.StructField("expense_id", T.LongType(), False),
        T.StructField("body", T.StringType(), False),
    ]
)
ID_REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType(), False),
        T.StructField("received_at", T.TimestampType(), False),
        T.StructField("expense_id", T.LongType(), False),
    ]
)
SUMMARY_REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType(), False),
        T.StructField("received_at", T.TimestampType(), False),
        T.StructField("month", T.StringType(), True),
        T.StructField("year", T.StringType(), True),
    ]
)
FORM_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType(), False),
        T.StructField("submitted_at", T.TimestampType(), False),
        T.StructField("description", T.StringType(), True),
        T.StructField("date_value", T.StringType(), True),
        T.StructField("cost", T.DoubleType(), True),
        T.StructField("category", T.StringType(), True),
    ]
)

REQUEST_SCHEMAS = {
    "expense_posts": POSTS_SCHEMA,
    "bulk_posts": BULK_SCHEMA,
    "expense_puts": PUTS_SCHEMA,
    "expense_deletes": ID_REQUEST_SCHEMA,
    "expense_lookups": ID_REQUEST_SCHEMA,
    "summary_requests": SUMMARY_REQUEST_SCHEMA,
    "form_submissions": FORM_SCHEMA,
}

SUMMARY_ENTRY = T.StructType(
    [T.StructField("category", T.StringType()), T.StructField("total_cost", T.DoubleType())]
)

# Rejection reasons, in the order the single-insert rules test them.
MALFORMED_BODY = "malformed_body"
MISSING_REQUIRED = "missing_required"
DESCRIPTION_TOO_LONG = "description_too_long"
DESCRIPTION_EMPTY = "description_empty"
INVALID_DATE_TYPE = "invalid_date_type"
INVALID_DATE = "invalid_date"
INVALID_COST = "invalid_cost"
COST_NOT_POSITIVE = "cost_not_positive"
INVALID_CATEGORY = "invalid_category"
# Entry-form and batch specific reasons.
MISSING_FIELDS = "missing_fields"
MISSING_DATE = "missing_date"
INVALID_RECORD = "invalid_record"
INVALID_BATCH = "invalid_batch"
# Ledger table rules.
REPEATED_ID = "repeated_id"

MAX_DESCRIPTION_CHARS = 25
# Costs at or above this bound are refused: they cannot be real expenses and
# would lose cent precision in a DOUBLE.
COST_UPPER_BOUND = 1e18

# Arrival sequence given to rows of a ledger snapshot: before every request.
SNAPSHOT_SEQ = -(2**63)
