"""Reports over the ledger: totals, shares, summaries and listings.

All totals are exact decimal sums (see :mod:`ledgerflow.functions.money`)
returned as DOUBLE.  Every report aggregates with a partial aggregate before
its shuffle, and the per-month steps after the first aggregate work on at
most eight rows per month, so no report moves ledger rows to one task.
"""

from __future__ import annotations

import calendar
import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow import schema as S
from ledgerflow.functions import dates, money
from ledgerflow.plans.changes import SPREAD
from ledgerflow.sources import ledger as L
from ledgerflow.sources.ledger_store import LedgerStore

PARTS_PER_READ = 8


def _year_month() -> list:
    return [F.year("date").alias("year"), F.month("date").alias("month")]


def _ledger(spark: SparkSession, root: str) -> DataFrame:
    return L.read_snapshot(spark, L.snapshot_path(root))


# ---------------------------------------------------------------- totals


def category_totals(ledger: DataFrame) -> DataFrame:
    """Total per category over every date (the all-time distribution)."""
    return ledger.groupBy("category").agg(money.total(F.col("cost")).alias("total_cost"))


def _month_category_sums(ledger: DataFrame) -> DataFrame:
    """(year, month, category, total AMOUNT, n) for months and categories with rows."""
    return ledger.groupBy(*_year_month(), "category").agg(
        money.exact_sum(F.col("cost")).alias("total"), F.count(F.lit(1)).alias("n")
    )


def monthly_category_totals(ledger: DataFrame) -> DataFrame:
    """Total per calendar month and category; categories without spend are absent."""
    return ledger.groupBy(*_year_month(), "category").agg(money.total(F.col("cost")).alias("total_cost"))


def monthly_total(ledger: DataFrame) -> DataFrame:
    """Total per calendar month that has rows."""
    return ledger.groupBy(*_year_month()).agg(money.total(F.col("cost")).alias("total_cost"))


def month_total(ledger: DataFrame, year: int, month: int) -> DataFrame:
    """One row: the total of one month, 0 (not NULL) when it has no rows."""
    return _in_month(ledger, year, month).agg(
        F.coalesce(money.total(F.col("cost")), F.lit(0.0)).alias("total_cost")
    ).select(F.lit(year).alias("year"), F.lit(month).alias("month"), "total_cost")


def monthly_summary(ledger: DataFrame) -> DataFrame:
    """Per month: each category's total as currency text, then a TOTAL row.

    The month total is re-aggregated from the category totals (at most
    eight rows per month), so both always agree and the ledger is scanned
    and shuffled once.
    """
    return summary_text(_month_category_sums(ledger))


def summary_text(cats: DataFrame) -> DataFrame:
    """The monthly summary, from exact totals per month and category."""
    totals = cats.groupBy("year", "month").agg(money.add_up(F.col("total")).alias("total")).withColumn(
        "category", F.lit("TOTAL")
    )
    both = cats.select("year", "month", "category", "total").unionByName(totals)
    return both.select(
        "year", "month", "category", money.amount_text(F.col("total")).alias("total_text")
    ).orderBy("year", "month", (F.col("category") == "TOTAL").asc(), "category")


def month_summary(ledger: DataFrame, year: int, month: int) -> DataFrame:
    """Summary table of one month; an empty month gives only TOTAL '$0.00'."""
    return _summary_rows(_in_month(ledger, year, month).groupBy("category").agg(money.exact_sum(F.col("cost")).alias("total")))


def _summary_rows(cats: DataFrame) -> DataFrame:
    """Currency text per category, and a TOTAL row over the (at most eight) category sums."""
    total = cats.agg(money.add_up(F.col("total")).alias("total")).withColumn("category", F.lit("TOTAL"))
    return cats.unionByName(total).select(
        "category", money.amount_text(F.col("total")).alias("total_text")
    )


def category_share(ledger: DataFrame) -> DataFrame:
    """Each category's total and percent of its month (the monthly pie data)."""
    cats = monthly_category_totals(ledger)
    month_sum = F.sum("total_cost").over(Window.partitionBy("year", "month"))
    return cats.withColumn("percent", F.lit(100.0) * F.col("total_cost") / month_sum).orderBy(
        "year", "month", F.desc("total_cost"), "category"
    )


def category_share_all_time(ledger: DataFrame) -> DataFrame:
    """Each category's total and percent of all spending.

    The grand total is taken over the (at most eight) category rows.
    """
    cats = category_totals(ledger)
    grand = F.sum("total_cost").over(Window.partitionBy(F.lit(0)))
    return cats.withColumn("percent", F.lit(100.0) * F.col("total_cost") / grand)


def spending_vs_usual(ledger: DataFrame) -> DataFrame:
    """Each month's spending per category beside the monthly average of the year before.

    ``usual_cost`` is a twelfth of the sum over the 12 calendar months before
    the month, so months without spending lower it; NULL when all 12 are empty.
    The window runs over one row per month and category.
    """
    months = F.col("year") * 12 + F.col("month")
    year_before = Window.partitionBy("category").orderBy(months).rangeBetween(-12, -1)
    usual = monthly_category_totals(ledger).withColumn("usual_cost", F.sum("total_cost").over(year_before) / 12)
    return usual.withColumn("percent", F.when(F.col("usual_cost") != 0, 100 * F.col("total_cost") / F.col("usual_cost")))


def summary_documents(ledger: DataFrame) -> DataFrame:
    """One nested summary per month: sorted category totals and the overall total.

    The overall total is the exact sum of the category totals, so the two
    always agree; at most eight entries are collected per month.
    """
    cats = _month_category_sums(ledger)
    return cats.groupBy("year", "month").agg(
        F.sort_array(
            F.collect_list(F.struct("category", money.as_double(F.col("total")).alias("total_cost")))
        ).cast("array<struct<category:string,total_cost:double>>").alias("category_totals"),
        money.as_double(money.add_up(F.col("total"))).alias("overall_total"),
    )


# ---------------------------------------------------------------- periods


def period_key(ledger: DataFrame) -> DataFrame:
    """Each row's year, month and 'YYYY-MM' period."""
    return ledger.select(
        "id", *_year_month(), dates.period_text(F.col("date")).alias("period")
    )


def period_label(ledger: DataFrame) -> DataFrame:
    """A chart title per month with rows, plus the all-time title."""
    months = ledger.select(*_year_month()).distinct()
    spark = ledger.sparkSession
    all_time = spark.range(1).select(
        F.lit(None).cast("int").alias("year"), F.lit(None).cast("int").alias("month")
    )
    both = months.unionByName(all_time)
    return both.withColumn("label", dates.distribution_title(F.col("year"), F.col("month")))


# ---------------------------------------------------------------- listings


def display_projection(ledger: DataFrame) -> DataFrame:
    """Rows for display: id, description, category, cost, ISO date text."""
    return ledger.select(
        "id", "description", "category", "cost", F.date_format("date", "yyyy-MM-dd").alias("date")
    )


def _in_month(ledger: DataFrame, year: int, month: int) -> DataFrame:
    """Rows dated in one calendar month, as a half-open date range.

    A range on the raw column reaches the Parquet scan as pushed filters
    and skips row groups; ``year(date)`` would not.  ``sources.ledger.read_month``
    opens only the month's folder of a stored table.
    """
    first = F.make_date(F.lit(year), F.lit(month), F.lit(1))
    return ledger.filter((F.col("date") >= first) & (F.col("date") < F.add_months(first, 1)))


_INT_TEXT = re.compile(r"^\s*[+-]?[0-9]+\s*$")
_YEAR_TEXT = re.compile(r"[0-9]{4}")


def _month_number(month: str, year: str) -> int | None:
    """The month asked for, None when there is no such month."""
    if not _INT_TEXT.match(month):
        raise ValueError(f"month is not an integer: {month!r}")
    number = int(month.strip())
    return number if 1 <= number <= 12 and _YEAR_TEXT.fullmatch(year) else None


def list_expenses(
    ledger: DataFrame,
    month: str | None = None,
    year: str | None = None,
    category: str | None = None,
) -> DataFrame:
    """Ledger rows filtered by an optional period and an optional category.

    The period applies only when month and year are both given and
    non-empty.  A month that is not an integer text raises ValueError; a month
    outside 1-12 or a year that is not four digits gives no rows.  Category
    matches exactly; None, '' and 'All' mean no category filter.
    """
    out = ledger
    if month and year:
        number = _month_number(month, year)
        out = _in_month(out, int(year), number) if number else out.filter(F.lit(False))
    if category and category != "All":
        out = out.filter(F.col("category") == F.lit(category))
    return out.select(*S.LEDGER_COLUMNS)


def list_stored(store: LedgerStore, month: str | None = None, year: str | None = None, category: str | None = None) -> DataFrame:
    """:func:`list_expenses` of a lasting ledger; a month's listing opens only that month's folders."""
    number = _month_number(month, year) if month and year else None
    days = [f"{year}-{number:02d}-{day:02d}" for day in (1, calendar.monthrange(int(year), number)[1])] if number and int(year) else []
    return list_expenses(store.read(*days), month, year, category)


def filter_category(ledger: DataFrame, category: str) -> DataFrame:
    return ledger.filter(F.col("category") == F.lit(category))


def filter_description(ledger: DataFrame, description: str) -> DataFrame:
    """id and cost of rows whose description equals the text exactly."""
    return ledger.filter(F.col("description") == F.lit(description)).select("id", "cost")


def filter_cost(ledger: DataFrame, bound: float) -> DataFrame:
    """Rows whose cost is strictly below ``bound``."""
    return ledger.filter(F.col("cost") < F.lit(float(bound)))


def count_where(ledger: DataFrame, cost, date, category, description) -> DataFrame:
    """Number of rows equal to all four values; a NULL value matches nothing."""
    pred = (
        (F.col("cost") == F.lit(cost).cast("double"))
        & (F.col("date") == F.lit(date).cast("date"))
        & (F.col("category") == F.lit(category).cast("string"))
        & (F.col("description") == F.lit(description).cast("string"))
    )
    return ledger.agg(F.count_if(F.coalesce(pred, F.lit(False))).cast("bigint").alias("n"))


def where_equal(ledger: DataFrame, column: str, value: str) -> DataFrame:
    """Rows whose ``column`` (category or description) is exactly ``value``; NULL never is."""
    if column not in ("category", "description"):
        raise ValueError(f"can only select by category or description, not {column!r}")
    return ledger.where(F.col(column) == F.lit(value))


def duplicate_expense_groups(ledger: DataFrame) -> DataFrame:
    """Groups of two or more rows equal in every column but id.

    Grouping treats two NULL descriptions as equal; texts compare exactly.

    Nearly every row is a group of its own, so a task holds as many groups as it
    has rows.  The rows are therefore dealt to more and smaller partitions first;
    the id takes part, so the copies of one expense lie in several.
    """
    keys = ["cost", "date", "category", "description"]
    parts = PARTS_PER_READ * ledger.rdd.getNumPartitions()
    return (
        ledger.repartition(parts, *keys, F.pmod("id", F.lit(SPREAD)))
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
        )
        .filter(F.col("n") >= 2)
    )


def month_dashboard(ledger: DataFrame, year: int, month: int, category: str | None = None) -> DataFrame:
    """Listing, shares and summary for one month in one frame.

    ``section`` is 'listing' (rows of the month, narrowed by the category),
    'share' and 'summary' (per category of the whole month; the category
    choice does not narrow them).  Shares and summary come from one set of
    category sums.
    """
    rows = _in_month(ledger, year, month)
    listing_rows = rows
    if category and category != "All":
        listing_rows = rows.filter(F.col("category") == F.lit(category))
    none = {c: F.lit(None).cast(t) for c, t in [
        ("id", "bigint"), ("description", "string"), ("category", "string"), ("cost", "double"),
        ("date", "string"), ("total_cost", "double"), ("percent", "double"), ("total_text", "string"),
    ]}
    order = ["section", "id", "description", "category", "cost", "date", "total_cost", "percent", "total_text"]

    def shape(df, section, **cols):
        full = {**none, **cols}
        return df.select(F.lit(section).alias("section"), *[full[c].alias(c) for c in order[1:]])

    listing = shape(
        listing_rows, "listing", id=F.col("id"), description=F.col("description"),
        category=F.col("category"), cost=F.col("cost"), date=F.date_format("date", "yyyy-MM-dd"),
    )
    cats = rows.groupBy("category").agg(money.exact_sum(F.col("cost")).alias("total"))
    spent = money.as_double(F.col("total"))
    month_sum = F.sum(spent).over(Window.partitionBy(F.lit(0)))
    share = shape(
        cats, "share", category=F.col("category"), total_cost=spent,
        percent=F.lit(100.0) * spent / month_sum,
    )
    summary = shape(
        _summary_rows(cats), "summary", category=F.col("category"), total_text=F.col("total_text"),
    )
    return listing.unionByName(share).unionByName(summary)


# ---------------------------------------------------------------- jobs


def run_category_totals(spark: SparkSession, root: str) -> DataFrame:
    return category_totals(_ledger(spark, root))


def run_monthly_total(spark: SparkSession, root: str) -> DataFrame:
    return monthly_total(_ledger(spark, root))


def run_monthly_category_totals(spark: SparkSession, root: str) -> DataFrame:
    return monthly_category_totals(_ledger(spark, root))


def run_monthly_summary(spark: SparkSession, root: str) -> DataFrame:
    return monthly_summary(_ledger(spark, root))


def run_spending_vs_usual(spark: SparkSession, root: str) -> DataFrame:
    return spending_vs_usual(_ledger(spark, root))


def run_category_share(spark: SparkSession, root: str) -> DataFrame:
    return category_share(_ledger(spark, root))


def run_category_share_all_time(spark: SparkSession, root: str) -> DataFrame:
    return category_share_all_time(_ledger(spark, root))


def run_period_key(spark: SparkSession, root: str) -> DataFrame:
    return period_key(_ledger(spark, root))


def run_period_label(spark: SparkSession, root: str) -> DataFrame:
    return period_label(_ledger(spark, root))


def run_display_projection(spark: SparkSession, root: str) -> DataFrame:
    return display_projection(_ledger(spark, root))


def run_list_expenses(spark: SparkSession, root: str, month: str | None = None,
                      year: str | None = None, category: str | None = None, path: str | None = None) -> DataFrame:
    """List the snapshot under ``root``, or the lasting ledger at ``path``."""
    if path:
        return list_stored(LedgerStore(spark, path, L.snapshot_path(root)), month, year, category)
    return list_expenses(_ledger(spark, root), month, year, category)


def run_filter_description(spark: SparkSession, root: str, description: str = "Groceries") -> DataFrame:
    return filter_description(_ledger(spark, root), description)


def run_filter_cost(spark: SparkSession, root: str, bound: float = 1000.0) -> DataFrame:
    return filter_cost(_ledger(spark, root), bound)


def run_count_where(spark: SparkSession, root: str, cost: float = 21.61, date: str = "2021-06-27",
                    category: str = "Food", description: str = "Groceries") -> DataFrame:
    return count_where(_ledger(spark, root), cost, date, category, description)


def run_duplicate_expense_groups(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_expense_groups(_ledger(spark, root))


def run_month_dashboard(spark: SparkSession, root: str, year: int = 2024, month: int = 3,
                        category: str | None = "Food") -> DataFrame:
    return month_dashboard(_ledger(spark, root), year, month, category)


# ---------------------------------------------------------------- plain SQL
# Plain SQL statements of the same reports over a table named expense_ledger,
# used by the tests to check the DataFrame plans against an independent engine.

_EXACT = "CAST(cost AS DECIMAL(38,12))"

CATEGORY_TOTALS_SQL = f"""
SELECT category, CAST(SUM({_EXACT}) AS DOUBLE) AS total_cost
FROM expense_ledger GROUP BY category
"""

MONTHLY_TOTAL_SQL = f"""
SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST(SUM({_EXACT}) AS DOUBLE) AS total_cost
FROM expense_ledger GROUP BY 1, 2
"""

SPENDING_VS_USUAL_SQL = f"""
WITH sums AS (
  SELECT year(date)::INTEGER AS year, month(date)::INTEGER AS month, category, SUM({_EXACT})::DOUBLE AS total_cost
  FROM expense_ledger GROUP BY ALL
)
SELECT a.year, a.month, a.category, a.total_cost, SUM(b.total_cost) / 12 AS usual_cost,
       100 * a.total_cost / (SUM(b.total_cost) / 12) AS percent
FROM sums a LEFT JOIN sums b ON a.category = b.category
 AND (a.year - b.year) * 12 + a.month - b.month BETWEEN 1 AND 12
GROUP BY a.year, a.month, a.category, a.total_cost
"""

MONTHLY_CATEGORY_TOTALS_SQL = f"""
SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, category,
       CAST(SUM({_EXACT}) AS DOUBLE) AS total_cost
FROM expense_ledger GROUP BY 1, 2, 3
"""

MONTHLY_SUMMARY_SQL = f"""
WITH cats AS (
  SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, category,
         SUM({_EXACT}) AS total
  FROM expense_ledger GROUP BY 1, 2, 3
), both_levels AS (
  SELECT year, month, category, total FROM cats
  UNION ALL
  SELECT year, month, 'TOTAL', SUM(total) FROM cats GROUP BY 1, 2
)
SELECT year, month, category, '$' || CAST(CAST(ROUND(total, 2) AS DECIMAL(38,2)) AS VARCHAR) AS total_text
FROM both_levels
"""

CATEGORY_SHARE_SQL = f"""
WITH cats AS (
  SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, category,
         CAST(SUM({_EXACT}) AS DOUBLE) AS total_cost
  FROM expense_ledger GROUP BY 1, 2, 3
)
SELECT year, month, category, total_cost,
       100.0 * total_cost / SUM(total_cost) OVER (PARTITION BY year, month) AS percent
FROM cats
"""

CATEGORY_SHARE_ALL_TIME_SQL = f"""
WITH cats AS (
  SELECT category, CAST(SUM({_EXACT}) AS DOUBLE) AS total_cost FROM expense_ledger GROUP BY 1
)
SELECT category, total_cost, 100.0 * total_cost / SUM(total_cost) OVER () AS percent FROM cats
"""

PERIOD_KEY_SQL = """
SELECT id, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       strftime(date, '%Y-%m') AS period
FROM expense_ledger
"""

PERIOD_LABEL_SQL = """
SELECT DISTINCT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       'Expense Distribution - ' || strftime(date, '%B %Y') AS label
FROM expense_ledger
UNION ALL
SELECT NULL, NULL, 'Expense Distribution'
"""

DISPLAY_PROJECTION_SQL = """
SELECT id, description, category, cost, strftime(date, '%Y-%m-%d') AS date FROM expense_ledger
"""

LEDGER_ROWS_SQL = "SELECT id, cost, date, category, description FROM expense_ledger"

GROCERIES_COSTS_SQL = "SELECT id, cost FROM expense_ledger WHERE description = 'Groceries'"

COSTS_BELOW_1000_SQL = "SELECT id, cost, date, category, description FROM expense_ledger WHERE cost < 1000"

REPEATED_ENTRY_COUNT_SQL = """
SELECT CAST(COUNT(*) AS BIGINT) AS n FROM expense_ledger
WHERE cost = 21.61 AND date = DATE '2021-06-27' AND category = 'Food'
  AND description = 'Groceries'
"""

DUPLICATE_GROUPS_SQL = """
SELECT cost, date, category, description, CAST(COUNT(*) AS BIGINT) AS n, MIN(id) AS min_id, MAX(id) AS max_id
FROM expense_ledger GROUP BY cost, date, category, description HAVING COUNT(*) >= 2
"""

WITHOUT_GROCERIES_SQL = """
SELECT id, cost, date, category, description FROM expense_ledger
WHERE description IS NULL OR description <> 'Groceries'
"""

MARCH_2024_FOOD_DASHBOARD_SQL = f"""
WITH m AS (SELECT * FROM expense_ledger WHERE date >= DATE '2024-03-01' AND date < DATE '2024-04-01'),
cats AS (SELECT category, SUM({_EXACT}) AS total FROM m GROUP BY category)
SELECT 'listing' AS section, id, description, category, cost, strftime(date, '%Y-%m-%d') AS date,
       CAST(NULL AS DOUBLE) AS total_cost, CAST(NULL AS DOUBLE) AS percent, CAST(NULL AS VARCHAR) AS total_text
FROM m WHERE category = 'Food'
UNION ALL
SELECT 'share', NULL, NULL, category, NULL, NULL, CAST(total AS DOUBLE),
       100.0 * CAST(total AS DOUBLE) / SUM(CAST(total AS DOUBLE)) OVER (), NULL
FROM cats
UNION ALL
SELECT 'summary', NULL, NULL, category, NULL, NULL, NULL, NULL,
       '$' || CAST(CAST(ROUND(total, 2) AS DECIMAL(38,2)) AS VARCHAR)
FROM cats
UNION ALL
SELECT 'summary', NULL, NULL, 'TOTAL', NULL, NULL, NULL, NULL,
       '$' || CAST(CAST(ROUND(COALESCE(SUM(total), 0), 2) AS DECIMAL(38,2)) AS VARCHAR)
FROM cats
"""


def run_month_total(spark: SparkSession, root: str, year: int = 2024, month: int = 3) -> DataFrame:
    return month_total(_ledger(spark, root), year, month)


def run_month_summary(spark: SparkSession, root: str, year: int = 2024, month: int = 3) -> DataFrame:
    return month_summary(_ledger(spark, root), year, month)


def run_filter_category(spark: SparkSession, root: str, category: str = "Food") -> DataFrame:
    return filter_category(_ledger(spark, root), category)
