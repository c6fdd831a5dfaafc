"""Language-model scoring with Katz backoff.

The model is a bigram model over all words.  Bigram counts are discounted by
Good-Turing, and the mass this frees goes to the unseen successors of a word in
proportion to their unigram probability, with backoff weights that make every
distribution sum to one:

    P(w | h) = discounted count(h, w) / count(h)     if (h, w) was seen
             = weight(h) * P(w)                       otherwise

The end of a text is a word too, and what stands before a text's first word.

Counts cover all training texts and are stored as Parquet, partitioned by
n-gram order.  To score, every task holds the most frequent n-grams, at most
FREQUENT of each order; the rarer ones are looked up by joins, and no key
of such a join can be a large share of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.arrow_text import blocks, mix, prefix_hash, runs, span_hash
from ledgerflow.session import new_work_dir, reliable_checkpoint

FREQUENT = 1 << 20
COMMON = 1 << 17
DISCOUNTED_UP_TO = 5
ADDED = 0.1
TEXT_END = np.int64(1)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts, each closed by TEXT_END, and each text's first token.

    Words are runs without ASCII white space; only A-Z are lower-cased.
    """
    parts, counts = [], []
    for _, _, data, offsets in blocks(column):
        lower = data + np.where((data >= 65) & (data <= 90), np.uint8(32), np.uint8(0))
        starts, ends = runs(~_SPACE[lower], offsets)
        firsts = np.searchsorted(starts, offsets)
        parts.append(np.insert(span_hash(prefix_hash(lower), starts, ends).view(np.int64), firsts[1:], TEXT_END))
        counts.append(np.diff(firsts) + 1)
    flat = np.concatenate(parts) if parts else np.zeros(0, np.int64)
    return flat, np.concatenate(([0], np.cumsum(np.concatenate(counts or [[]])))).astype(np.int64)


def look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, missing: float) -> np.ndarray:
    """values at ``wanted`` in the sorted ``keys``, or ``missing``."""
    if not len(keys):
        return np.full(len(wanted), missing, values.dtype)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], values.dtype.type(missing))


@dataclass
class KatzModel:
    """What every task holds, and the folder with all n-gram counts."""

    folder: str
    train_tokens: int
    distinct: int
    words: np.ndarray  # hashes of the frequent words, sorted
    word_counts: np.ndarray
    backoff: np.ndarray  # log10 weight of each frequent word as a history
    pairs: np.ndarray  # frequent bigrams, sorted
    gains: np.ndarray  # log10 of P(w | h) over weight(h) * P(w)

    @property
    def mass(self) -> float:
        """What smoothed counts are divided by: one more word stands for all unknown ones."""
        return self.train_tokens + ADDED * (self.distinct + 1)


def pair_keys(histories: np.ndarray, words: np.ndarray) -> np.ndarray:
    """One hash for each bigram."""
    return mix(histories.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + words.view(np.uint64)).view(np.int64)


def histories_of(flat: np.ndarray) -> np.ndarray:
    """The token before each one: every text follows the end of another."""
    return np.append(TEXT_END, flat[:-1])[: len(flat)]


def count_pairs(docs: DataFrame) -> DataFrame:
    """(history, word, n) over all texts; every batch sends each distinct bigram once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat, _ = tokens(batch.column("text"))
            histories = histories_of(flat)
            _, first, n = np.unique(pair_keys(histories, flat), return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(histories[first]), pa.array(flat[first]), pa.array(n.astype(np.int64))], ["history", "word", "n"])

    counted = docs.select("text").mapInArrow(run, "history long, word long, n long")
    return counted.groupBy("history", "word").agg(F.sum("n").alias("n"))


def least_count(counts: DataFrame, limit: int) -> int:
    """The lowest n such that at most ``limit`` rows have as much or more."""
    histogram = counts.groupBy(F.least("n", F.lit(1 << 20)).alias("n")).count().toArrow()
    order = np.argsort(-histogram["n"].to_numpy())
    fitting = np.cumsum(histogram["count"].to_numpy()[order]) <= limit
    return int(histogram["n"].to_numpy()[order][fitting].min()) if fitting.any() else 1 << 62


def frequent(counts: DataFrame, limit: int, *columns: str) -> list[np.ndarray]:
    """The rows with the highest counts, at most ``limit``, by key: all rows down to some count."""
    rows = counts.where(F.col("n") >= least_count(counts, limit)).select("key", *columns).toArrow()
    by = np.argsort(rows["key"].to_numpy())
    return [rows[c].to_numpy()[by] for c in ("key", *columns)]


def attached(pairs: DataFrame, facts: DataFrame, key: str) -> DataFrame:
    """``pairs`` with the ``facts`` (key, total, ...) about one of their words.

    The facts about common words go to every task.  Only pairs of rarer words
    are dealt out by word, so no busy word gathers its pairs in one task.
    """
    least = least_count(facts.select(F.col("total").alias("n")), COMMON)
    common = F.broadcast(facts.where(F.col("total") >= least).drop("total"))
    rarer = facts.where(F.col("total") < least).drop("total")
    return pairs.join(common, key).unionByName(pairs.join(common, key, "left_anti").join(rarer, key))


def good_turing(counts_of_counts: dict[int, int]) -> np.ndarray:
    """The factor for each count from 0 to DISCOUNTED_UP_TO; 1 where the corpus is too small to tell."""
    k, factors = DISCOUNTED_UP_TO, np.ones(DISCOUNTED_UP_TO + 1)
    n = [counts_of_counts.get(r, 0) for r in range(k + 2)]
    if all(n[1:]) and (common := (k + 1) * n[k + 1] / n[1]) < 1:
        for r in range(1, k + 1):
            factor = ((r + 1) * n[r + 1] / (r * n[r]) - common) / (1 - common)
            factors[r] = factor if 0 < factor <= 1 else 1.0
    return factors


def fit(docs: DataFrame) -> KatzModel:
    """Count the texts of ``docs`` and store the model; null texts are empty."""
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "ngrams")
    # There can be nearly as many bigrams as tokens, so they are stored as packed columns.
    count_pairs(docs).write.parquet(f"{folder}/pairs")
    pairs = spark.read.schema("history long, word long, n long").parquet(f"{folder}/pairs")
    counts = reliable_checkpoint(pairs.groupBy("word").agg(F.sum("n").alias("total")))
    train_tokens, distinct = counts.agg(F.coalesce(F.sum("total"), F.lit(0)), F.count("*")).first()
    mass = train_tokens + ADDED * (distinct + 1)
    words = counts.select("word", "total", ((F.col("total") + ADDED) / mass).alias("p"))
    rarest = pairs.where(F.col("n") <= DISCOUNTED_UP_TO + 1).groupBy("n").count().collect()
    factors = good_turing({r["n"]: r["count"] for r in rarest})

    # Per history: tokens, tokens after discounting, and the unigram mass of its successors.
    discounted = F.col("n") * F.coalesce(F.get(F.array(*map(F.lit, factors.tolist())), F.col("n").cast("int")), F.lit(1.0))
    sums = attached(pairs, words, "word").groupBy("history").agg(
        F.sum("n").alias("total"), F.sum(discounted).alias("seen"), F.sum("p").alias("covered")
    )
    # A history that frees no mass gets one more token's worth; unknown words always remain.
    size = F.when(F.col("seen") >= F.col("total") - 1e-9, F.col("total") + 1.0).otherwise(F.col("total"))
    weight = (1 - F.col("seen") / size) / F.greatest(1 - F.col("covered"), F.lit(ADDED / mass))
    histories = reliable_checkpoint(sums.select("history", "total", size.alias("size"), F.log10(weight).alias("backoff")))
    # Every token is followed by another, so a word's count as a history is its count.
    histories.select(F.col("history").alias("key"), F.col("total").alias("n"), "backoff").write.parquet(f"{folder}/order=1")

    def gains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            history, word, n, p, size, backoff = (batch.column(c).to_numpy() for c in ("history", "word", "n", "p", "size", "backoff"))
            factor = np.where(n <= DISCOUNTED_UP_TO, factors[np.minimum(n, DISCOUNTED_UP_TO)], 1.0)
            gain = np.log10(factor * n / size) - backoff - np.log10(p)
            yield pa.RecordBatch.from_arrays([pa.array(pair_keys(history, word)), batch.column("n"), pa.array(gain)], ["key", "n", "gain"])

    known = attached(attached(pairs, words, "word"), histories, "history")
    known.mapInArrow(gains, "key long, n long, gain double").write.parquet(f"{folder}/order=2")
    unigrams, bigrams = stored(spark, folder)
    return KatzModel(folder, train_tokens, distinct, *frequent(unigrams, FREQUENT, "n", "backoff"), *frequent(bigrams, FREQUENT, "gain"))


def stored(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """All unigrams (key, n, backoff) and bigrams (key, n, gain) of a model."""
    return tuple(
        spark.read.schema(f"key long, n long, {value} double").parquet(f"{folder}/order={order}")
        for order, value in ((1, "backoff"), (2, "gain"))
    )


PARTS = "doc_id long, ngram_order int, key long, times long, n_tokens long, n_known long, base double, score double"


def score_parts(batch: pa.RecordBatch, model: KatzModel) -> Iterator[pa.RecordBatch]:
    """What a task can say about its texts, and the n-grams it must look up (with their order)."""
    flat, firsts = tokens(batch.column("text"))
    rows = len(firsts) - 1
    row = np.repeat(np.arange(rows), np.diff(firsts))
    ids, names = batch.column("doc_id"), [part.split()[0] for part in PARTS.split(", ")]
    count = look_up(model.words, model.word_counts, flat, 0)
    pair = pair_keys(histories_of(flat), flat)
    gain = look_up(model.pairs, model.gains, pair, np.nan)
    found = count > 0
    logs = np.where(found, np.log10(count + ADDED), 0.0)
    # A text's histories are its own tokens, as its end also stands before its first word.
    score = logs + look_up(model.words, model.backoff, flat, 0.0) + np.nan_to_num(gain)
    sums = [np.bincount(row, x, rows) for x in (found, logs, score)]
    zeros = np.zeros(rows, np.int64)
    yield pa.RecordBatch.from_arrays(
        [ids, *map(pa.array, (zeros.astype(np.int32), zeros, zeros, np.diff(firsts), sums[0].astype(np.int64), sums[1], sums[2]))], names
    )
    for order, keys, asked in ((1, flat, ~found), (2, pair, np.isnan(gain))):
        at, key = row[asked], keys[asked]
        by = np.lexsort((key, at))
        at, key = at[by], key[by]
        head = np.flatnonzero(np.append(True, (at[1:] != at[:-1]) | (key[1:] != key[:-1]))) if len(at) else at
        times, zeros = np.diff(np.append(head, len(at))).astype(np.int64), np.zeros(len(head), np.int64)
        blank = zeros.astype(np.float64)
        yield pa.RecordBatch.from_arrays(
            [ids.take(pa.array(at[head])), *map(pa.array, (np.full(len(head), order, np.int32), key[head], times, zeros, zeros, blank, blank))], names
        )


def score_documents(docs: DataFrame, model: KatzModel) -> DataFrame:
    """Score every text of ``docs`` (doc_id, text).

    Returns doc_id, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score (log10 probability under smoothed unigrams) and score (under the
    Katz model).  A null or empty text is its end alone.  doc_id is unique;
    further columns are ignored.
    """
    spark = docs.sparkSession
    held = spark.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, _, _ in blocks(batch.column("text")):
                yield from score_parts(batch.slice(lo, hi - lo), held.value)

    path = new_work_dir(spark, "looked-up")
    docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PARTS).write.mode("overwrite").parquet(path)
    parts = spark.read.schema(PARTS).parquet(path)
    unigrams, bigrams = stored(spark, model.folder)
    sums = ["n_tokens", "n_known", "base", "score"]
    seen = F.coalesce("n", F.lit(0))
    log = F.col("times") * F.log10(seen + ADDED)
    known = F.when(seen > 0, F.col("times")).otherwise(0)
    words = parts.where("ngram_order = 1").select("doc_id", "key", "times").join(unigrams, "key", "left")
    words = words.select("doc_id", F.lit(0).alias("n_tokens"), known.alias("n_known"), log.alias("base"), (log + F.col("times") * F.coalesce("backoff", F.lit(0.0))).alias("score"))
    pairs = parts.where("ngram_order = 2").select("doc_id", "key", "times").join(bigrams, "key")
    pairs = pairs.select("doc_id", F.lit(0).alias("n_tokens"), F.lit(0).alias("n_known"), F.lit(0.0).alias("base"), (F.col("times") * F.col("gain")).alias("score"))
    both = parts.where("ngram_order = 0").select("doc_id", *sums).unionAll(words).unionAll(pairs)
    total = both.groupBy("doc_id").agg(*(F.sum(c).alias(c) for c in sums))
    every = F.col("n_tokens") * float(np.log10(model.mass))
    return total.select(
        "doc_id", "n_tokens", "n_known", F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        (F.col("base") - every).alias("base_score"), (F.col("score") - every).alias("score"),
    )


def run_katz_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a model of nine tenths of the documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    scores = score_documents(docs, fit(docs.where(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])
