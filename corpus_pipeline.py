"""From raw documents to token ids: the corpus pipeline.

Each stage takes all documents that the one before kept.  Its result is stored
as Parquet in the shared work folder and read again, so a lost executor costs
at most the running stage.

The first stage gives every row a key of its own, ROW_KEY, which is stored with
its result.  Later stages tell rows apart by it, so doc_id may be null or repeated.
A column of that name in the documents is replaced.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.byte_bpe import RANK_FILE, encode_documents
from ledgerflow.llm.containment import drop_contaminated
from ledgerflow.llm.language_id import UNDETERMINED, identify_languages, learn_languages
from ledgerflow.llm.near_dedup import near_duplicate_classes
from ledgerflow.llm.repeats import remove_repeats
from ledgerflow.session import new_work_dir

REPEATED_WORDS = 51
ROW_KEY = "row_key"


def identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that are in some language: those with text to tell it by."""
    docs = docs.drop(ROW_KEY)
    # The documents' own columns travel apart, so none clashes with what is found.
    found = identify_languages(docs.select("text", F.struct(*docs.columns).alias("document")), learn_languages(docs))
    kept = found.where(F.col("lang_pred") != UNDETERMINED)
    return kept.select("document.*", F.monotonically_increasing_id().alias(ROW_KEY))


def deduplicated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate class: that with the smallest doc_id, then the smallest key."""
    classes = near_duplicate_classes(docs.select(F.col(ROW_KEY).alias("doc_id"), "text")).toDF(ROW_KEY, "class_id")
    rank = F.struct(F.col("doc_id").isNull(), "doc_id", ROW_KEY)
    first = docs.select(ROW_KEY, "doc_id").join(classes, ROW_KEY).groupBy("class_id").agg(F.min(rank)[ROW_KEY].alias(ROW_KEY))
    return docs.join(first, ROW_KEY, "left_semi").select(*docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of over 50 words, or of 400 bytes, that occur more than once; every document stays."""
    keyed = docs.withColumnsRenamed({"doc_id": "own_id", ROW_KEY: "doc_id"})
    cut = remove_repeats(keyed, words=REPEATED_WORDS)
    new = {
        ROW_KEY: F.col("doc_id"), "doc_id": F.col("others")["own_id"], "text": F.col("text"), "n_chars": F.length("text").cast("long"),
    }
    return cut.select(*(new.get(c, F.col("others")[c]).alias(c) for c in docs.columns))


def decontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))


STAGES = [
    ("language identification", identified),
    ("near-duplicate removal", deduplicated),
    ("repeated-passage removal", without_repeats),
    ("benchmark decontamination", decontaminated),
    ("byte-level BPE encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        path = new_work_dir(spark, f"stage-{k + 1}")
        stage(spark, docs, sf_dir).write.mode("overwrite").parquet(path)
        docs = spark.read.parquet(path)
    return docs
