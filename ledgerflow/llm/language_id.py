"""Language identification with error-correcting output codes.

Every language gets a codeword of +1/-1 bits.  One linear classifier per bit,
over hashed letter trigrams, predicts that bit; a text takes the language whose
codeword loses least against the predicted bits, each bit weighted by how well
its classifier does.  Two languages that lose almost alike flag the text as
ambiguous.

The classifiers are fitted on a bounded sample: about ``per_language`` labelled
texts of each language, chosen by a hash of doc_id.  Prediction reads whole
texts and nothing but the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.arrow_text import blocks, fold_case

FEATURES = 2048
UNDETERMINED = "und"
_HASH_SPACE = 1 << 30
_LETTER = np.zeros(256, bool)
_LETTER[[*range(97, 123), *range(128, 256)]] = True


@dataclass
class LanguageCodes:
    """Codewords (languages x bits) and the classifier of each bit."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    bit_weights: np.ndarray


def trigram_features(column: pa.Array) -> Iterator[np.ndarray]:
    """Unit vectors of hashed letter-trigram frequencies, some rows at a time."""
    for lo, hi, data, offsets in blocks(column, block_rows=500):
        rows = hi - lo
        folded = fold_case(data)
        folded = np.where(_LETTER[folded], folded, np.uint8(32)).astype(np.uint32)
        row = np.repeat(np.arange(rows, dtype=np.int32), np.diff(offsets))
        padded = np.concatenate((np.full(1, 32, np.uint32), folded, np.full(1, 32, np.uint32)))
        left, right = padded[:-2].copy(), padded[2:].copy()
        left[offsets[:-1][np.diff(offsets) > 0]] = 32
        right[offsets[1:][np.diff(offsets) > 0] - 1] = 32
        keys = ((left << np.uint32(16)) | (folded << np.uint32(8)) | right) * np.uint32(2654435761)
        slot = (keys >> np.uint32(21)).astype(np.int32)
        used = folded != 32
        counts = np.bincount(row[used] * FEATURES + slot[used], minlength=rows * FEATURES)
        values = np.sqrt(counts.reshape(rows, FEATURES)).astype(np.float32)
        yield values / np.maximum(np.linalg.norm(values, axis=1, keepdims=True), 1e-9)


def codewords(n: int, seed: int = 7) -> np.ndarray:
    """Codewords for ``n`` languages: every split of them if few, else the best of many random draws."""
    if n <= 5:
        bits = [[1 if (k >> j) & 1 else -1 for j in range(n)] for k in range(1, max(2, 1 << (n - 1)))]
        return np.array(bits, np.float32).T
    rng, width = np.random.default_rng(seed), int(np.ceil(10 * np.log2(n)))
    draws = [rng.choice(np.array([-1, 1], np.float32), (n, width)) for _ in range(50)]
    return min(draws, key=lambda c: (c @ c.T - width * 2 * np.eye(n)).max())


def fit_codes(features: np.ndarray, languages: list[str], ridge: float = 0.1) -> LanguageCodes:
    """Fit one ridge classifier per code bit."""
    names = sorted(set(languages))
    codes = codewords(len(names))
    target = codes[[names.index(x) for x in languages]]
    # The normal equations are summed over some rows at a time, to hold no second copy of the features.
    size = features.shape[1] + 1
    square, product = np.zeros((size, size)), np.zeros((size, codes.shape[1]))
    for lo in range(0, len(features), 256):
        x = np.ones((len(features[lo : lo + 256]), size))
        x[:, :-1] = features[lo : lo + 256]
        square += x.T @ x
        product += x.T @ target[lo : lo + 256]
    square[np.diag_indices(size)] += ridge
    weights = np.linalg.solve(square, product)
    right = ((features @ weights[:-1].astype(np.float32) + weights[-1]) * target > 0).mean(axis=0)
    bit_weights = np.log(np.clip(right, 0.501, 0.999) / np.clip(1 - right, 0.001, 0.499))
    return LanguageCodes(names, codes, weights.astype(np.float32), bit_weights / bit_weights.sum())


def learn_languages(labelled: DataFrame, per_language: int = 1000) -> LanguageCodes | None:
    """Learn from rows (doc_id, text, lang); None if no row has both text and lang."""
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return None
    share = F.create_map(*[F.lit(v) for k, n in counts.items() for v in (k, int(_HASH_SPACE * min(1.0, per_language / n)))])
    sample = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(_HASH_SPACE)) < share[F.col("lang")])

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [r.tobytes() for part in trigram_features(batch.column("text")) for r in part]
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(rows, pa.binary())], ["lang", "features"])

    rows = sample.select("lang", "text").mapInArrow(features, "lang string, features binary").toArrow()
    if not len(rows):
        return None
    languages, matrix = rows["lang"].to_pylist(), np.empty((len(rows), FEATURES), np.float32)
    for k, value in enumerate(rows["features"]):
        matrix[k] = np.frombuffer(value.as_buffer(), np.float32)
    del rows
    return fit_codes(matrix, languages)


def decode(features: np.ndarray, model: LanguageCodes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best language, its probability, and how far it leads the runner-up."""
    bits = features @ model.weights[:-1] + model.weights[-1]
    loss = np.maximum(0, 1 - bits[:, None, :] * model.codes[None]) @ model.bit_weights
    odds = np.exp(-4 * (loss - loss.min(axis=1, keepdims=True)))
    share = odds / odds.sum(axis=1, keepdims=True)
    ranked = np.sort(share, axis=1)
    lead = ranked[:, -1] - (ranked[:, -2] if share.shape[1] > 1 else 0)
    return share.argmax(axis=1), ranked[:, -1], lead


def identify_languages(docs: DataFrame, model: LanguageCodes | None, min_lead: float = 0.02) -> DataFrame:
    """Add lang_pred, score (0 to 1) and ambiguous to ``docs``; all its columns stay.

    A text that is null or has no letter gets ``und`` with score 0, as does
    every text if there is no model.
    """
    added = {"lang_pred": "string", "score": "double", "ambiguous": "boolean"}
    docs = docs.drop(*added)
    if model is None:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0), "ambiguous": F.lit(False)})
    flag = "has_letter"
    while flag in docs.columns:
        flag += "_"

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores, leads = [], [], []
            for part in trigram_features(batch.column("text")):
                best, score, lead = decode(part, model)
                names += [model.languages[k] for k in best]
                scores.append(score)
                leads.append(lead)
            known = batch.column(flag).to_numpy(zero_copy_only=False).astype(bool)
            score = np.where(known, np.concatenate(scores or [np.zeros(0)]), 0.0).clip(0, 1)
            unclear = known & (np.concatenate(leads or [np.zeros(0)]) < min_lead)
            names = [n if k else UNDETERMINED for n, k in zip(names, known, strict=True)]
            kept = [c for c in batch.schema.names if c != flag]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(names, pa.string()), pa.array(score, pa.float64()), pa.array(unclear)],
                [*kept, *added],
            )

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema), *(f"{k} {v}" for k, v in added.items())])
    return docs.withColumn(flag, F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))).mapInArrow(identify, schema)


def run_language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language, learning from two thirds of the documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = learn_languages(docs.where(~held_out))
    found = identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")
