"""Recurring expenses: what comes back month after month.

The ledger is first added up to one row per category, description and month, in
a partial aggregate before the shuffle, so that a description which a tenth of
all expenses share costs no task more than its months.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.functions import money
from ledgerflow.sources import ledger as L

MIN_MONTHS = 3


def comparable(description: Column) -> Column:
    """A description without white space of any kind at its ends, in lower case; null if nothing is left."""
    return F.nullif(F.lower(F.regexp_replace(description, r"(?U)^\s++|\s++\z", "")), F.lit(""))


def recurring_expenses(ledger: DataFrame, min_months: int = MIN_MONTHS) -> DataFrame:
    """Every unbroken series of at least ``min_months`` months with expenses of one category and description.

    A month without such an expense ends a series.  Amounts may vary, and every
    row of a month counts, repeated entries too.  Rows without a description,
    category or date belong to no series.
    """
    named = ledger.select("category", comparable(F.col("description")).alias("description"), "date", "cost").dropna(subset=["category", "description", "date"])
    month = (F.year("date") * 12 + F.month("date")).alias("month")
    monthly = named.groupBy("category", "description", month).agg(
        F.min("date").alias("first"), F.max("date").alias("last"), F.count("*").alias("n"), money.exact_sum(F.col("cost")).alias("total")
    )
    # Within a series month and row number rise together, so their difference names it.
    by_month = Window.partitionBy("category", "description").orderBy("month")
    series = monthly.withColumn("series", F.col("month") - F.row_number().over(by_month)).groupBy("category", "description", "series")
    return series.agg(
        F.date_format(F.min("first"), "yyyy-MM").alias("first_month"),
        F.date_format(F.max("last"), "yyyy-MM").alias("last_month"),
        F.count("*").cast("int").alias("months"),
        F.sum("n").alias("n"),
        money.as_double(money.add_up(F.col("total"))).alias("total_cost"),
    ).where(F.col("months") >= min_months).drop("series")


def run_recurring_expenses(spark: SparkSession, root: str, min_months: int = MIN_MONTHS) -> DataFrame:
    return recurring_expenses(L.read_snapshot(spark, L.snapshot_path(root)), min_months)


# The same result as plain SQL over a table named expense_ledger; the tests compare the two.
RECURRING_EXPENSES_SQL = r"""
WITH named AS (
    SELECT category, lower(regexp_replace(description, '^[\s\x0b\pZ]+|[\s\x0b\pZ]+$', '', 'g')) AS description,
           year(date) * 12 + month(date) AS m, date, cost
    FROM expense_ledger
), months AS (
    SELECT category, description, m, m - row_number() OVER (PARTITION BY category, description ORDER BY m) AS series
    FROM (SELECT DISTINCT category, description, m FROM named WHERE description <> '')
)
SELECT category, description, strftime(min(date), '%Y-%m') AS first_month, strftime(max(date), '%Y-%m') AS last_month,
       count(DISTINCT m)::INT AS months, count(*) AS n, sum(cost) AS total_cost
FROM named JOIN months USING (category, description, m)
GROUP BY category, description, series
HAVING count(DISTINCT m) >= 3
"""
