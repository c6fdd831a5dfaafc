"""Near-duplicate embeddings by randomised-rotation binary codes.

Unit vectors are turned by fixed random rotations.  The signs of a turned vector
are its binary code, and the inner product of vector and code is its correction
factor: code divided by factor stands for the vector, with an error that is at
right angles to it.  Codes and factors are computed once and stored.

The inner product of two vectors is estimated from their stored codes alone,
taking one vector's code and the other's from different rotations, so that their
errors are independent and the estimate has no bias.  A confidence bound tells
which pairs may reach the threshold.  Only for these are the full vectors
fetched, and computed exactly in double precision.

Pairs to look at come from the codes too: their pieces are hashed into buckets,
and vectors that share a bucket are compared.  Equal vectors are merged first,
so copies never pair up.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.components import connected_components
from ledgerflow.session import reliable_checkpoint

MIN_COSINE = 0.98
BANDS, BAND_BITS = 40, 16
BOUND_WIDTH = 5.0
CODES = "label {}, vec_id long, length int, signs binary, factors array<float>, codes array<int>"


@lru_cache(maxsize=4)
def rotations(size: int, count: int, seed: int = 11) -> np.ndarray:
    """``count`` random rotations of ``size`` dimensions, side by side."""
    rng = np.random.default_rng(seed)
    return np.hstack([np.linalg.qr(rng.standard_normal((size, size)))[0] for _ in range(count)])


def padded_size(size: int) -> int:
    return max(64, -(-size // 8) * 8)


def unit_rows(vectors: list[list[float]]) -> np.ndarray:
    """Vectors of one length as unit rows in double precision, padded with zeros."""
    matrix = np.array(vectors, np.float64)
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    return np.pad(matrix, ((0, 0), (0, padded_size(matrix.shape[1]) - matrix.shape[1])))


def rotation_count(size: int) -> int:
    """Enough rotations for all bands, and two at least, as an estimate needs two that differ."""
    return max(2, -(-BANDS * BAND_BITS // size))


def encode(vectors: list[list[float]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs and correction factors of every rotation, and bucket numbers (vectors x BANDS)."""
    x = unit_rows(vectors)
    size = x.shape[1]
    count = rotation_count(size)
    turned = x @ rotations(size, count)
    factors = np.abs(turned).reshape(len(x), count, size).sum(axis=2) / np.sqrt(size)
    bits = turned > 0
    bands = bits[:, : BANDS * BAND_BITS].reshape(len(x), BANDS, BAND_BITS) @ (1 << np.arange(BAND_BITS))
    return np.packbits(bits, axis=1), factors, bands


def estimate(left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray], length: int, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Unbiased inner products of pairs of (packed signs, factors), and how far they stray at a true ``cosine``."""
    size = padded_size(length)
    count = rotation_count(size)
    turns = rotations(size, count)
    total, parts, errors = [], [], []
    for signs, factors in (left, right):
        part = np.where(np.unpackbits(signs, axis=1), 1.0, -1.0).reshape(len(signs), count, size) / (np.sqrt(size) * factors[:, :, None])
        parts.append(part)
        total.append(part.reshape(len(signs), -1) @ turns.T)
        errors.append((1 / factors**2 - 1).mean(axis=1))
    pairs = count * (count - 1)
    # Codes of one rotation err alike, so their products are taken out again.
    found = ((total[0] * total[1]).sum(axis=1) - (parts[0] * parts[1]).sum(axis=(1, 2))) / pairs
    variance = (1 - cosine**2) * (errors[0] + errors[1]) / count + errors[0] * errors[1] / pairs
    return found, BOUND_WIDTH * np.sqrt(np.maximum(variance, 0) / (size - 1))


def same_size_groups(*columns: list[list[float]]) -> Iterator[np.ndarray]:
    """Row numbers grouped by vector length; a pair of unequal lengths is in no group."""
    sizes = np.array([[len(v) for v in column] for column in columns]).reshape(len(columns), -1)
    for size in np.unique(sizes[0]):
        rows = np.flatnonzero((sizes == size).all(axis=0))
        if len(rows):
            yield rows


def encode_vectors(vectors: DataFrame) -> DataFrame:
    """Every vector's length, codes, correction factors and bucket numbers: the columns of CODES."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("embedding").to_pylist()
            for rows in same_size_groups(values):
                signs, factors, bands = encode([values[k] for k in rows])
                kept = batch.select(["label", "vec_id"]).take(pa.array(rows))
                yield pa.RecordBatch.from_arrays(
                    [
                        *kept.columns, pa.array(np.full(len(rows), len(values[rows[0]]), np.int32)), pa.array([s.tobytes() for s in signs], pa.binary()),
                        pa.array(list(factors.astype(np.float32)), pa.list_(pa.float32())), pa.array(list(bands.astype(np.int32)), pa.list_(pa.int32())),
                    ],
                    ["label", "vec_id", "length", "signs", "factors", "codes"],
                )

    return vectors.select("label", "vec_id", "embedding").mapInArrow(run, CODES.format(vectors.schema["label"].dataType.simpleString()))


def linked_pairs(vectors: DataFrame, min_cosine: float) -> DataFrame:
    """Pairs (a < b) of distinct vectors with equal labels that are similar enough."""
    coded = reliable_checkpoint(encode_vectors(vectors))
    members = coded.select("label", "length", "vec_id", F.posexplode("codes").alias("band", "code"))
    bucket = ["label", "length", "band", "code"]
    pairs = members.withColumnRenamed("vec_id", "a").join(members.withColumnRenamed("vec_id", "b"), bucket).where("a < b")
    pairs = pairs.select("a", "b").distinct()

    def may_link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("length").to_numpy()
            near = np.zeros(batch.num_rows, bool)
            for length in np.unique(lengths):
                rows = np.flatnonzero(lengths == length)
                some = batch.take(pa.array(rows))
                sides = [
                    (np.array([np.frombuffer(v, np.uint8) for v in some.column(f"signs_{k}").to_pylist()]), np.array(some.column(f"factors_{k}").to_pylist()))
                    for k in "ab"
                ]
                found, bound = estimate(*sides, int(length), min_cosine)
                near[rows] = found + bound >= min_cosine
            yield batch.select(["a", "b"]).filter(pa.array(near))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = batch.column("x").to_pylist(), batch.column("y").to_pylist()
            near = np.zeros(len(x), bool)
            for rows in same_size_groups(x, y):
                near[rows] = (unit_rows([x[k] for k in rows]) * unit_rows([y[k] for k in rows])).sum(axis=1) >= min_cosine
            yield batch.select(["a", "b"]).filter(pa.array(near))

    codes = coded.select("vec_id", "length", "signs", "factors")
    both = pairs.join(codes.toDF("a", "length", "signs_a", "factors_a"), "a").join(codes.drop("length").toDF("b", "signs_b", "factors_b"), "b")
    undecided = both.mapInArrow(may_link, "a long, b long")
    values = vectors.select("vec_id", "embedding")
    full = undecided.join(values.toDF("a", "x"), "a").join(values.toDF("b", "y"), "b").select("a", "b", "x", "y")
    return full.mapInArrow(link, "a long, b long")


def embedding_duplicates(embeddings: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """n_links, component_id and kept for every row of ``embeddings`` (vec_id, embedding, label).

    Vectors link when their labels are equal and not null and their cosine is
    at least ``min_cosine``.  Null, empty and zero vectors, and those with a
    null or non-finite component, link with nothing; vectors of different
    lengths do not link.  vec_id is unique; further columns are ignored.
    """
    sound = F.exists("embedding", lambda v: v != 0) & F.forall(
        "embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))
    )
    rows = embeddings.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), "label")
    rows = rows.withColumn("sound", F.coalesce(sound & F.col("label").isNotNull(), F.lit(False)))
    rows = rows.withColumn("digest", F.when(F.col("sound"), F.md5(F.to_json("embedding").cast("binary"))))
    same = ["label", "digest"]
    merged = rows.where("sound").groupBy(*same).agg(F.min(F.struct("vec_id", "embedding")).alias("first"), F.count("*").alias("copies"))
    merged = reliable_checkpoint(merged.select(*same, "first.*", "copies"))

    links = reliable_checkpoint(linked_pairs(merged, min_cosine))
    copies = merged.select(F.col("vec_id").alias("b"), "copies")
    both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    partners = both.join(copies, "b").groupBy("a").agg(F.sum("copies").alias("partners")).withColumnRenamed("a", "vec_id")
    classes = connected_components(links).withColumnRenamed("node", "vec_id")
    named = merged.join(partners, "vec_id", "left").join(classes, "vec_id", "left").select(
        *same,
        (F.col("copies") - 1 + F.coalesce("partners", F.lit(0))).alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
    )
    named = reliable_checkpoint(named.where("n_links > 0"))
    found = rows.select("vec_id", *same).join(named, same, "left")
    component = F.coalesce("component_id", "vec_id")
    return found.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))


def run_embedding_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Link all near-duplicate embeddings of equal label."""
    return embedding_duplicates(spark.read.parquet(f"{folder}/embeddings.parquet"))
