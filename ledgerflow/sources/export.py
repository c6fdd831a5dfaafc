"""JSON documents: ledger rows as API objects and nested monthly summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.schema import SUMMARY_ENTRY
from pyspark.sql import types as T


def rows_as_json(ledger: DataFrame) -> DataFrame:
    """(id, json): each row as a JSON object with every key, NULLs as JSON null."""
    obj = F.struct(
        "id", "cost", F.date_format("date", "yyyy-MM-dd").alias("date"), "category", "description"
    )
    return ledger.select("id", F.to_json(obj, {"ignoreNullFields": "false"}).alias("json"))


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write a single-string-column frame as JSON-lines text files."""
    df.write.mode("errorifexists").text(path)


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path)


SUMMARY_DOCUMENT = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("category_totals", T.ArrayType(SUMMARY_ENTRY)),
        T.StructField("overall_total", T.DoubleType()),
    ]
)


def write_documents(df: DataFrame, path: str) -> None:
    """Write nested documents as JSON files, one object per line."""
    df.write.mode("errorifexists").option("ignoreNullFields", "false").json(path)


def read_documents(spark: SparkSession, path: str, schema: T.StructType = SUMMARY_DOCUMENT) -> DataFrame:
    return spark.read.schema(schema).json(path)
