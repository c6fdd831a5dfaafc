"""Near-duplicate documents by BagMinHash.

A document is a bag of word shingles; two bags are compared by weighted Jaccard
similarity, so repetition counts.  BagMinHash signs a bag with hierarchical
Poisson processes: each shingle's weight range is cut into intervals of doubling
length, each interval throws random points over time, and a point counts if its
place lies below the shingle's weight.  The earliest point in each register is
the signature.  Two bags agree in a register with a probability equal to their
similarity.

Signatures are banded.  In each bucket all texts are first compared with the
one that meets the most others.  Buckets that then still hold several classes
are searched by rare shingles: sorted by rarity, two similar bags share one of
their first shingles, whereas pages of one template share only common ones.
This finds every similar pair in them without comparing all with all.  Pairs
count only after an exact comparison of their bags.  Equal texts are merged before.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.arrow_text import blocks, mix, shingles, word_hashes
from ledgerflow.llm.components import connected_components
from ledgerflow.session import reliable_checkpoint

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
BANDS, ROWS = 21, 3
REGISTERS = BANDS * ROWS
_SLOT_BITS = np.uint64(20)
_ROW_BITS = np.uint64(14)


def uniform(bits: np.ndarray) -> np.ndarray:
    """Random numbers above 0 and up to 1 from random bits."""
    return ((bits >> np.uint64(11)).astype(np.float64) + 1) * 2.0**-53


def bags(hashes: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, hash and count of every distinct shingle, by row; at most 2**14 rows."""
    row = np.repeat(np.arange(len(firsts) - 1, dtype=np.uint64), np.diff(firsts))
    keys = np.sort((row << (np.uint64(64) - _ROW_BITS)) | (hashes >> _ROW_BITS))
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    counts = np.diff(np.append(starts, len(keys)))
    keys = keys[starts]
    return (keys >> (np.uint64(64) - _ROW_BITS)).astype(np.int64), keys << _ROW_BITS, counts


def bag_minhash(row: np.ndarray, shingle: np.ndarray, weight: np.ndarray, rows: int) -> np.ndarray:
    """Signatures (rows x REGISTERS) of weighted bags: the time of each register's first point."""
    signature = np.full(rows * REGISTERS, np.inf)
    total = np.bincount(row, weight, rows)
    # Weight intervals (0, 1], (1, 2], (2, 4], ...: as many as reach the weight.
    levels = np.ceil(np.log2(np.maximum(weight, 1))).astype(np.int64) + 1
    element = np.repeat(np.arange(len(row)), levels)
    level = np.arange(len(element)) - np.repeat(np.cumsum(levels) - levels, levels)
    low = np.where(level > 0, 2.0 ** (level - 1), 0.0)
    length = np.where(level > 0, low, 1.0)
    seed = mix(shingle[element] + (level.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))
    # Points after the time by which all registers are likely full change nothing.
    patience = np.log(REGISTERS) + 4.0
    pending = total > 0
    begun = np.zeros(rows)
    while pending.any():
        until = np.where(pending, REGISTERS * patience / np.maximum(total, 1), 0.0)
        here = np.flatnonzero(pending[row[element]])
        time, state = np.zeros(len(here)), seed[here]
        while len(here):
            state = mix(state + np.uint64(0xD1B54A32D192ED03))
            time = time - np.log(uniform(state)) / length[here]
            owner = row[element[here]]
            kept = time <= until[owner]
            here, time, state, owner = here[kept], time[kept], state[kept], owner[kept]
            place = mix(state ^ np.uint64(0x8CB92BA72F3D8DD7))
            counts = low[here] + uniform(place) * length[here] <= weight[element[here]]
            register = (mix(place) % np.uint64(REGISTERS)).astype(np.int64)
            at = (owner * REGISTERS + register)[counts]
            np.minimum.at(signature, at, time[counts])
        begun = until
        pending &= np.isinf(signature.reshape(rows, REGISTERS)).any(axis=1) & (begun > 0)
        patience *= 2
    return signature.reshape(rows, REGISTERS)


def band_keys(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For some rows at a time: whether a row has words, and its BANDS band keys."""
    for lo, hi, data, offsets in blocks(column):
        bag = bags(*shingles(*word_hashes(data, offsets), SHINGLE_WORDS))
        bits = bag_minhash(*bag, hi - lo).view(np.uint64).reshape(hi - lo, BANDS, ROWS)
        keys = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (hi - lo, 1))
        for k in range(ROWS):
            keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + bits[:, :, k])
        yield np.bincount(bag[0], minlength=hi - lo) > 0, keys.view(np.int64)


def similarity(a: str, b: str) -> float:
    """Weighted Jaccard similarity of two texts' bags of shingles."""
    _, _, data, offsets = next(blocks(pa.array([a, b]), 1 << 62))
    row, shingle, count = bags(*shingles(*word_hashes(data, offsets), SHINGLE_WORDS))
    split = np.searchsorted(row, 1)
    _, x, y = np.intersect1d(shingle[:split], shingle[split:], assume_unique=True, return_indices=True)
    shared = np.minimum(count[:split][x], count[split:][y]).sum()
    return float(shared / max(1, count.sum() - shared))


def sign_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, digest, bands): the text's MD5 and its band keys, empty for texts without words."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, values = [], []
            for worded, keys in band_keys(batch.column("text")):
                lengths.append(np.where(worded, BANDS, 0))
                values.append(keys[worded].ravel())
            ends = np.concatenate(([0], np.cumsum(np.concatenate(lengths or [[]])))).astype(np.int32)
            bands = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(values or [[]]).astype(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("digest"), bands], ["doc_id", "digest", "bands"])

    text = F.coalesce("text", F.lit(""))
    digest = F.unhex(F.md5(text.cast("binary"))).alias("digest")
    return docs.select(F.col("doc_id").cast("long"), digest, text.alias("text")).mapInArrow(sign, "doc_id long, digest binary, bands array<long>")


def bucket_members(texts: DataFrame) -> DataFrame:
    """(band, key, doc_id, size) of all texts that share a bucket, which has ``size`` texts."""
    bucket = ["band", "key"]
    members = texts.select("doc_id", F.posexplode("bands").alias(*bucket))
    sizes = members.groupBy(*bucket).agg(F.count("*").alias("size")).where("size > 1")
    return reliable_checkpoint(members.join(sizes, bucket))


def hub_pairs(members: DataFrame) -> DataFrame:
    """Distinct pairs (a < b) of each bucket's members with its hub.

    The hub is the member that meets the most texts over all bands.  The
    original that many copies were edited from is one, even where two copies
    differ too much to link with each other.
    """
    bucket = ["band", "key"]
    reach = members.groupBy("doc_id").agg(F.sum("size").alias("reach"))
    hubs = members.join(reach, "doc_id").groupBy(*bucket).agg(F.max_by("doc_id", F.struct("reach", -F.col("doc_id"))).alias("hub"))
    hubs = reliable_checkpoint(hubs)
    met = members.join(hubs, bucket).where("doc_id != hub")
    return met.select(F.least("doc_id", "hub").alias("a"), F.greatest("doc_id", "hub").alias("b")).distinct()


def with_classes(rows: DataFrame, links: DataFrame) -> DataFrame:
    """``rows`` with the class of each doc_id under ``links``."""
    named = rows.join(connected_components(links).toDF("doc_id", "class"), "doc_id", "left")
    return named.withColumn("class", F.coalesce("class", "doc_id"))


def occurrences(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every shingle; the hash also tells the first, second, ... of equal ones apart."""
    row, shingle, count = bags(*shingles(*word_hashes(data, offsets), SHINGLE_WORDS))
    of = np.repeat(np.arange(len(row)), count)
    nth = np.arange(1, len(of) + 1) - np.repeat(np.cumsum(count) - count, count)
    return row[of], mix(shingle[of] + nth.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def rare_shingles(texts: DataFrame, min_similarity: float) -> DataFrame:
    """(doc_id, shingle, place, size): the rarest shingles of each text, one of which any similar text shares.

    Rarity comes from a table of counts by hash.  Any order that is the same for
    all texts finds all pairs; a good one makes few others.
    """
    slots = 1 << int(_SLOT_BITS)
    shift = np.uint64(64) - _SLOT_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(slots, np.int64)
        for batch in batches:
            for _, _, data, offsets in blocks(batch.column("text")):
                n += np.bincount((occurrences(data, offsets)[1] >> shift).astype(np.int64), minlength=slots)
        slot = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(n[slot])], ["slot", "n"])

    counted = texts.mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    frequency = np.zeros(slots, np.int64)
    frequency[counted["slot"].to_numpy()] = counted["n"].to_numpy()
    held = texts.sparkSession.sparkContext.broadcast(frequency)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, data, offsets in blocks(batch.column("text")):
                row, shingle = occurrences(data, offsets)
                by = np.lexsort((shingle, held.value[(shingle >> shift).astype(np.int64)], row))
                row, shingle = row[by], shingle[by]
                size = np.bincount(row, minlength=hi - lo)
                place = np.arange(len(row)) - (np.cumsum(size) - size)[row]
                first = place <= size[row] - np.ceil(min_similarity * size[row] - 1e-6)
                row, shingle, place = row[first], shingle[first], place[first]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(row + lo)), *map(pa.array, (shingle.view(np.int64), place, size[row]))],
                    ["doc_id", "shingle", "place", "size"],
                )

    return texts.mapInArrow(pick, "doc_id long, shingle long, place long, size long")


def rare_pairs(rare: DataFrame, min_similarity: float, first_only: bool) -> DataFrame:
    """Distinct pairs (a < b) of texts in different classes that share a rare shingle early enough to be similar.

    With ``first_only``, texts meet only the shortest text of each shingle.
    """
    mixed = rare.groupBy("shingle").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low != high")
    rare = reliable_checkpoint(rare.join(mixed.select("shingle"), "shingle"))
    # Two similar texts share this part of their lengths together; so the shorter one needs fewer places.
    shared = min_similarity / (1 + min_similarity)
    short = rare.where(F.col("size") - F.col("place") >= 2 * shared * F.col("size") - 1e-6)
    short = short.select("shingle", F.struct("size", "doc_id", "place", "class").alias("s"))
    if first_only:
        short = short.groupBy("shingle").agg(F.min("s").alias("s"))
    long = rare.select("shingle", F.struct("size", "doc_id", "place", "class").alias("l"))
    left = F.least(F.expr("s.size - s.place"), F.expr("l.size - l.place"))
    similar = left >= shared * (F.col("s.size") + F.col("l.size")) - 1e-6
    ordered = F.expr("s.size < l.size or (s.size = l.size and s.doc_id < l.doc_id)")
    met = short.join(long, "shingle").where(F.expr("s.class != l.class") & ordered & similar)
    return met.select(F.least("s.doc_id", "l.doc_id").alias("a"), F.greatest("s.doc_id", "l.doc_id").alias("b")).distinct()


def find_links(docs: DataFrame, texts: DataFrame, min_similarity: float) -> DataFrame:
    """Links (a, b) that connect all similar texts which share a bucket."""
    members = bucket_members(texts)
    links = reliable_checkpoint(similar_pairs(docs, reliable_checkpoint(hub_pairs(members)), min_similarity))
    # A bucket of two texts is settled by its one comparison, one of a single class needs none.
    open_ = with_classes(members.where("size > 2"), links)
    mixed = open_.groupBy("band", "key").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low != high")
    unsettled = reliable_checkpoint(open_.join(mixed, ["band", "key"]).select("doc_id").distinct())
    rest = docs.select(F.col("doc_id").cast("long"), "text").join(unsettled, "doc_id", "left_semi")
    rare = reliable_checkpoint(rare_shingles(rest, min_similarity))
    for first_only in (True, False):
        pairs = reliable_checkpoint(rare_pairs(with_classes(rare, links), min_similarity, first_only))
        links = reliable_checkpoint(links.unionAll(similar_pairs(docs, pairs, min_similarity)))
    return links


def similar_pairs(docs: DataFrame, pairs: DataFrame, min_similarity: float) -> DataFrame:
    """The pairs whose bags are similar enough, compared exactly."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = batch.column("text_a"), batch.column("text_b")
            kept = [similarity(a[k].as_py(), b[k].as_py()) >= min_similarity for k in range(batch.num_rows)]
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    both = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    return both.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


def near_duplicate_classes(docs: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """(doc_id, class_id) for every document; class_id is the smallest doc_id of its near-duplicates.

    ``docs`` has doc_id, unique, and text; further columns are ignored.  Two
    documents are linked when their texts are equal (null and empty texts are
    equal) or their bags of five-word shingles are similar enough; classes
    are what links connect.  A text of fewer than five words is one shingle.
    """
    signed = reliable_checkpoint(sign_documents(docs))
    texts = signed.groupBy("digest").agg(F.min(F.struct("doc_id", "bands")).alias("first"), F.count("*").alias("copies"))
    texts = reliable_checkpoint(texts.select("digest", "first.*", "copies"))
    classes = connected_components(find_links(docs, texts, min_similarity))
    named = texts.join(classes, texts["doc_id"] == classes["node"], "left")
    # Only texts with copies or near-duplicates need an entry; all others are their own class.
    named = named.where("copies > 1 or component is not null").select("digest", F.coalesce("component", "doc_id").alias("class_id"))
    return signed.join(reliable_checkpoint(named), "digest", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))


def run_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Give every document its class of near-duplicates; kept marks one of each."""
    classes = near_duplicate_classes(spark.read.parquet(f"{folder}/documents.parquet"))
    return classes.withColumn("kept", F.col("doc_id") == F.col("class_id"))
