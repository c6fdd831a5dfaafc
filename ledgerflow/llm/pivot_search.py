"""Nearest neighbours by a permutation index.

A bounded sample of vectors serves as pivots.  Every vector is represented by
the order in which it sees them, nearest first, and posted in the inverted file
of its nearest pivot.  A query looks into the files of its own nearest pivots
and ranks their vectors by footrule distance: how far the pivots' places in the
two orders lie apart.  Vectors within a distance bound are ranked anew by the
exact inner product.

How many files to open and which distance to allow is measured: a sample of
queries is answered by brute force, and both are set so that RECALL of the true
neighbours is found.  The work therefore follows the data.  Where vectors form
clusters a few files are enough; where they lie at random, most must be opened.

Long vectors have large inner products in many directions.  They are made equal
in length by one more component first, which leaves the order of inner products
with a query as it is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.session import reliable_checkpoint

PIVOTS = 128
SAMPLE_QUERIES = 200
RECALL = 0.96
NEIGHBOURS = 20
QUERY_BLOCK = 1 << 14
_TILE = 1 << 17


@dataclass(frozen=True)
class PivotIndex:
    """Pivots (rows of unit length), the largest vector length, and how far to search."""

    pivots: np.ndarray
    longest: float
    files: int
    footrule: int

    def places(self, vectors: np.ndarray, queries: bool) -> np.ndarray:
        """The place (0: nearest) of every pivot in each vector's order."""
        order = np.argsort(-(lengthened(vectors, self.longest, queries) @ self.pivots.T), axis=1, kind="stable")
        out = np.empty(order.shape, np.uint8)
        np.put_along_axis(out, order, np.arange(order.shape[1], dtype=np.uint8)[None], 1)
        return out


def matrix(column: pa.Array, size: int) -> np.ndarray:
    """Vectors in double precision, shorter ones filled up with zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if (lengths == size).all():
        return values.reshape(-1, size)
    out = np.zeros((len(lengths), size))
    out[np.arange(size) < lengths[:, None]] = values
    return out


def lengthened(vectors: np.ndarray, longest: float, queries: bool) -> np.ndarray:
    """Unit vectors with one more component; queries only point, so theirs is zero."""
    scaled = vectors / (np.abs(vectors).max(axis=1, keepdims=True) if queries else longest)
    squares = (scaled**2).sum(axis=1, keepdims=True)
    if queries:
        return np.hstack([scaled / np.sqrt(squares), np.zeros_like(squares)])
    return np.hstack([scaled, np.sqrt(np.maximum(1 - squares, 0))])


def footrules(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Footrule distances of all rows of ``left`` to all rows of ``right``, pivot by pivot."""
    total = np.zeros((len(left), len(right)), np.uint16)
    a, b = np.ascontiguousarray(left.T), np.ascontiguousarray(right.T)
    for x, y in zip(a, b, strict=True):
        total += np.maximum(x[:, None], y) - np.minimum(x[:, None], y)
    return total


class Best:
    """The nearest ``k`` vectors seen so far for each of some queries."""

    def __init__(self, k: int):
        self.k = k
        self.query, self.vec, self.score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)

    def add(self, query: np.ndarray, vec: np.ndarray, score: np.ndarray) -> None:
        query, vec, score = (np.concatenate(p) for p in ((self.query, query), (self.vec, vec), (self.score, score)))
        order = np.lexsort((vec, -score, query))
        query, vec, score = query[order], vec[order], score[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        self.query, self.vec, self.score = (c[rank < self.k] for c in (query, vec, score))


_FOUND = "query long, vec_id long, score double"


def _sized(vectors: DataFrame) -> tuple[int, float]:
    """The most components and the greatest length of any vector."""
    largest = F.array_max(F.transform("embedding", lambda v: F.abs(v.cast("double"))))
    squares = F.aggregate("embedding", F.lit(0.0), lambda t, v: t + (v / F.col("largest")) * (v / F.col("largest")))
    row = vectors.withColumn("largest", largest).agg(F.max(F.size("embedding")), F.max(F.col("largest") * F.sqrt(squares))).first()
    return row[0], row[1]


def _sample(vectors: DataFrame, count: int, seed: int) -> tuple[np.ndarray, list[list[float]]]:
    rows = vectors.orderBy(F.xxhash64("vec_id", F.lit(seed)), "vec_id").limit(count).select("vec_id", F.col("embedding").cast("array<double>")).collect()
    return np.array([r[0] for r in rows], np.int64), [r[1] for r in rows]


def fit(vectors: DataFrame, queries: DataFrame, neighbours: int) -> tuple[PivotIndex, int]:
    """Choose pivots and search bounds from samples; also returns the most components of a vector."""
    size, longest = _sized(vectors)
    _, rows = _sample(vectors, PIVOTS, 1)
    pivots = lengthened(matrix(pa.array(rows, pa.list_(pa.float64())), size), longest, False)
    index = PivotIndex(pivots, longest, len(pivots), len(pivots) ** 2)
    names, rows = _sample(queries, SAMPLE_QUERIES, 2)
    asked = matrix(pa.array(rows, pa.list_(pa.float64())), size)
    places = index.places(asked, True)

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The true neighbours of the sample in this partition, with what the index says of them."""
        best, files, distances = Best(neighbours), {}, {}
        for batch in batches:
            x, ids = matrix(batch.column("embedding"), size), batch.column("vec_id").to_numpy()
            scores = np.where(names[:, None] == ids, -np.inf, asked @ x.T)
            kept = np.argsort(-scores, axis=1, kind="stable")[:, :neighbours]
            q, r = np.repeat(np.arange(len(asked)), kept.shape[1]), kept.ravel()
            q, r = q[scores[q, r] > -np.inf], r[scores[q, r] > -np.inf]
            best.add(q, ids[r], scores[q, r])
            seen = index.places(x[r], False)
            file, apart = places[q, seen.argmin(axis=1)], np.abs(places[q].astype(int) - seen).sum(axis=1)
            files |= zip(zip(q.tolist(), ids[r].tolist()), file.tolist())
            distances |= zip(zip(q.tolist(), ids[r].tolist()), apart.tolist())
            keys = list(zip(best.query.tolist(), best.vec.tolist()))
            files, distances = {k: files[k] for k in keys}, {k: distances[k] for k in keys}
        keys = list(zip(best.query.tolist(), best.vec.tolist()))
        columns = [best.query, best.vec, best.score, np.array([files[k] for k in keys], np.int64), np.array([distances[k] for k in keys], np.int64)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query", "vec_id", "score", "file", "footrule"])

    found = vectors.select("vec_id", "embedding").mapInArrow(nearest, f"{_FOUND}, file long, footrule long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    true = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= neighbours)
    share = (1 + RECALL) / 2
    files, footrule = true.agg(F.percentile("file", F.lit(share)), F.percentile("footrule", F.lit(share))).first()
    if files is None:
        return index, size
    return PivotIndex(pivots, longest, int(np.ceil(files)) + 1, int(np.ceil(footrule))), size


def search(vectors: DataFrame, queries: DataFrame, index: PivotIndex, size: int, neighbours: int) -> DataFrame:
    """(query, vec_id, score): the best ``neighbours`` of every query, and as many again per file opened.

    Each file is read once per block of QUERY_BLOCK queries.  Its vectors pass
    by in batches, so a task holds a block's queries and their best so far.
    """
    blocks = -(-queries.count() // QUERY_BLOCK) or 1

    def post(queries: bool) -> object:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                places = index.places(matrix(batch.column("embedding"), size), queries) if len(batch) else np.zeros((0, len(index.pivots)), np.uint8)
                files = np.argsort(places, axis=1)[:, : index.files if queries else 1].astype(np.int32)
                ends = np.arange(len(batch) + 1, dtype=np.int32) * files.shape[1]
                lists = pa.ListArray.from_arrays(ends, pa.array(files.ravel()))
                yield pa.RecordBatch.from_arrays(
                    [lists, *batch.columns, pa.array([p.tobytes() for p in places], pa.binary())], ["file", "vec_id", "embedding", "places"]
                )

        return run

    kind = vectors.schema["embedding"].dataType.simpleString()
    posted = f"file array<int>, vec_id long, embedding {kind}, places binary"
    asked = queries.select("vec_id", "embedding").mapInArrow(post(True), posted)
    asked = asked.select(F.explode("file").alias("file"), F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"), F.lit(False).alias("stored"), "vec_id", "embedding", "places")
    stored = vectors.select("vec_id", "embedding").mapInArrow(post(False), posted)
    stored = stored.select(F.col("file")[0].alias("file"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"), F.lit(True).alias("stored"), "vec_id", "embedding", "places")

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, held, best = None, [], Best(neighbours)

        def result() -> pa.RecordBatch:
            ids = asked_ids[best.query] if len(best.query) else best.query
            return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(best.vec), pa.array(best.score)], ["query", "vec_id", "score"])

        asked_ids = x = px = None
        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("file", "block", "stored")], axis=1)
            cuts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1), True]) if len(keys) else []
            for lo, hi in zip(cuts[:-1], cuts[1:]):
                part, (file, block, is_stored) = batch.slice(lo, hi - lo), keys[lo]
                if (file, block) != group:
                    if len(best.query):
                        yield result()
                    group, held, best, x = (file, block), [], Best(neighbours), None
                ids, y = part.column("vec_id").to_numpy(), matrix(part.column("embedding"), size)
                py = np.frombuffer(b"".join(part.column("places").to_pylist()), np.uint8).reshape(len(ids), -1)
                if not is_stored:
                    held.append((ids, y, py))
                    continue
                if not held:
                    continue
                if x is None:
                    asked_ids, x, px = (np.concatenate(c) for c in zip(*held))
                step = max(1, _TILE // len(y))
                for at in range(0, len(x), step):
                    q, r = np.nonzero(footrules(px[at : at + step], py) <= index.footrule)
                    q += at
                    best.add(q, ids[r], (x[q] * y[r]).sum(axis=1))
        if len(best.query):
            yield result()

    both = asked.unionByName(stored).repartition("file", "block").sortWithinPartitions("file", "block", "stored")
    return both.mapInArrow(rank, _FOUND)


def nearest_neighbours(embeddings: DataFrame, is_query: str, neighbours: int = NEIGHBOURS) -> DataFrame:
    """(query_id, rank, vec_id, score): the nearest vectors of every row that ``is_query`` selects.

    ``embeddings`` has vec_id (unique) and embedding; further columns are
    ignored.  Nearest means the largest inner product; equal ones go by vec_id.
    A row is no neighbour of its own.  Null, empty and zero vectors, and those
    with a null or non-finite component, take no part; a shorter vector counts
    as filled up with zeros.  Equal vectors are stored and searched for once.
    """
    sound = F.exists("embedding", lambda v: v != 0) & F.forall(
        "embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))
    )
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", F.expr(is_query).alias("asks")).where(sound)
    rows = rows.withColumn("digest", F.md5(F.to_json("embedding").cast("binary")))
    # Of equal vectors no answer needs more than the first few, and one that asks may be left out of them.
    copy = F.row_number().over(Window.partitionBy("digest").orderBy("vec_id"))
    distinct = rows.withColumn("copy", copy).where(F.col("copy") <= neighbours + 1).groupBy("digest").agg(
        F.min(F.struct("vec_id", "embedding")).alias("first"), F.sort_array(F.collect_list("vec_id")).alias("ids")
    )
    distinct = reliable_checkpoint(distinct.select("digest", "first.*", "ids"))
    asking = reliable_checkpoint(rows.where("asks").select(F.col("vec_id").alias("query_id"), "digest"))
    queries = reliable_checkpoint(distinct.join(asking.select("digest"), "digest", "left_semi"))
    if queries.isEmpty():
        empty = asking.select("query_id", F.lit(0).alias("rank"), F.col("query_id").alias("vec_id"), F.lit(0.0).alias("score"))
        return empty.where("false")

    index, size = fit(distinct, queries, neighbours)
    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")

    def answers(queries: DataFrame, index: PivotIndex) -> DataFrame:
        found = search(distinct, queries, index, size, neighbours + 1).withColumn("at", F.row_number().over(best))
        copies = found.where(F.col("at") <= neighbours + 1).join(distinct.select("vec_id", "ids"), "vec_id")
        copies = copies.select("query", F.explode("ids").alias("vec_id"), "score").withColumn("at", F.row_number().over(best))
        return reliable_checkpoint(copies.where(F.col("at") <= neighbours + 1).drop("at"))

    found = answers(queries, index)
    wanted = min(neighbours + 1, distinct.agg(F.sum(F.size("ids"))).first()[0])
    full = found.groupBy(F.col("query").alias("vec_id")).count().where(F.col("count") >= wanted)
    short = reliable_checkpoint(queries.join(full, "vec_id", "left_anti"))
    if not short.isEmpty():
        # Too few vectors within the bounds: these queries look at all of them.
        everything = PivotIndex(index.pivots, index.longest, len(index.pivots), len(index.pivots) ** 2)
        found = found.join(short.select(F.col("vec_id").alias("query")), "query", "left_anti").unionByName(answers(short, everything))

    named = asking.join(queries.select("digest", F.col("vec_id").alias("query")), "digest").join(found, "query").where("vec_id != query_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return named.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= neighbours)


def run_pivot_search(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest neighbours of every twentieth vector among all vectors."""
    return nearest_neighbours(spark.read.parquet(f"{folder}/embeddings.parquet"), "vec_id % 20 = 0")
