"""Category suggestions for requests refused because of their category."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow import schema as S
from ledgerflow.functions import json_fields as J
from ledgerflow.plans import requests as P
from ledgerflow.sources import json_records as R


def respelled(text: Column) -> Column:
    """The category that ``text`` equals but for case and white space of any kind, else NULL."""
    bare = F.lower(F.regexp_replace(text, r"(?U)\s", ""))
    return F.coalesce(*[F.when(bare == c.lower(), F.lit(c)) for c in S.CATEGORIES])


def usual_categories(ledger: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The most frequent category of each description as written, and of each one without case and outer spaces."""
    counts = ledger.where("description is not null").groupBy("description", "category").agg(F.count("*").alias("n"))
    tidy = counts.groupBy(tidied().alias("tidy"), "category").agg(F.sum("n").alias("n"))
    most = F.max_by("category", F.struct("n", "category"))
    return counts.groupBy("description").agg(most.alias("exact")), tidy.groupBy("tidy").agg(most.alias("similar"))


def tidied() -> Column:
    return F.lower(F.trim("description"))


def sent_category(refused: DataFrame) -> DataFrame:
    """Add ``sent_category``: the body's category as text, a non-string as its JSON text."""
    found = J.parse_into(refused, "body", "_v").withColumn("_c", J.field(F.col("_v"), "category"))
    found = found.withColumn("_m", J.marker(F.col("_c"))).withColumn("_k", J.kind(F.col("_c"), F.col("_m")))
    return found.withColumn("sent_category", J.text(F.col("_c"), F.col("_k"), F.col("_m"))).drop("_v", "_c", "_m", "_k")


def category_suggestions(refused: DataFrame, ledger: DataFrame) -> DataFrame:
    """A valid category for each refused request (seq, body, description).

    Another spelling of a category means that category.  Otherwise the request
    gets the usual category of its description in the ledger, of the same
    description in other case or padding, or of the whole ledger; an empty
    ledger suggests 'Other'.
    """
    exact, similar = usual_categories(ledger)
    overall = ledger.groupBy("category").count().orderBy(F.desc("count"), "category").first()
    asked = sent_category(refused).withColumn("tidy", tidied())
    joined = asked.join(exact, "description", "left").join(similar, "tidy", "left")
    best = F.coalesce(respelled(F.col("sent_category")), "exact", "similar", F.lit(overall["category"] if overall else "Other"))
    return joined.select("seq", "sent_category", "description", best.alias("suggested_category"))


def run_category_suggestions(spark: SparkSession, root: str) -> DataFrame:
    refused = P.run_rejected_posts(spark, root).where(F.col("reason") == S.INVALID_CATEGORY)
    described = R.parse_records(refused.select("seq", "body"))
    text = F.when(F.col("description_kind") == J.STRING, F.col("description_text")).otherwise(F.col("description_json"))
    return category_suggestions(described.select("seq", "body", text.alias("description")), P.snapshot(spark, root))
