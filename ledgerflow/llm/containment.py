"""Benchmark decontamination by size-partitioned MinHash containment search.

Short test items are looked for inside long documents.  Items are partitioned
by size; for each size class the documents are cut into all windows of that
size, whose MinHash values can be compared with an item's although the whole
document is far longer.  An item that lies unbroken in a document always
shares its MinHash value with one of the windows; several hash functions keep
slightly altered items.  An item shorter than a shingle is one shingle of its
own length.  Each candidate is then checked by exact containment:
the share of the item's word shingles that the document has.

Items are held in memory a bounded block at a time; every block is compared
with all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.arrow_text import blocks, mix, shingles, word_hashes
from ledgerflow.session import reliable_checkpoint

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
HASHES = 8
BLOCK_ITEMS = 20_000
MATCHES = "doc_id long, item_id long, containment double"


class ItemIndex:
    """MinHash values of the items, by size class and hash function."""

    def __init__(self, item_ids: list[int], texts: list[str | None], min_containment: float):
        self.min_containment = min_containment
        self.multipliers = mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)
        self.items: list[tuple[int, np.ndarray]] = []
        short: dict[int, dict[int, list[int]]] = {}
        for lo, _, data, offsets in blocks(pa.array(texts, pa.string())):
            words, starts = word_hashes(data, offsets)
            hashes, firsts = shingles(words, starts, SHINGLE_WORDS)
            for k in range(len(offsets) - 1):
                size = int(starts[k + 1] - starts[k])
                if 0 < size < SHINGLE_WORDS:
                    whole, _ = shingles(words[starts[k] : starts[k + 1]], np.array([0, size]), size)
                    short.setdefault(size, {}).setdefault(int(whole[0]), []).append(item_ids[lo + k])
                elif size:
                    self.items.append((item_ids[lo + k], np.unique(hashes[firsts[k] : firsts[k + 1]])))
        # Per number of words: the sorted shingles, and the items that each of them is.
        self.short = {size: (np.array(sorted(found), np.uint64), found) for size, found in short.items()}
        # A window must fit into what an altered item leaves, so it is a power of two below that.
        widths = [1 << int(np.log2(max(1.0, min_containment * len(s)))) for _, s in self.items]
        self.classes: dict[int, list[tuple[np.ndarray, np.ndarray, np.ndarray]]] = {}
        for width in sorted(set(widths)):
            members = np.array([k for k, w in enumerate(widths) if w == width])
            self.classes[width] = []
            for m in self.multipliers:
                values = np.array([self.scramble(self.items[k][1], m).min() for k in members], np.uint32)
                order = np.argsort(values)
                hit = np.zeros(1 << 16, bool)
                hit[values >> np.uint32(16)] = True
                self.classes[width].append((hit, values[order], members[order]))

    @staticmethod
    def scramble(hashes: np.ndarray, multiplier: np.uint64) -> np.ndarray:
        return ((hashes * multiplier) >> np.uint64(32)).astype(np.uint32)

    def candidates(self, hashes: np.ndarray, row: np.ndarray) -> set[tuple[int, int]]:
        """(row, item) pairs that share a MinHash value; ``row`` is each shingle's document."""
        found: set[tuple[int, int]] = set()
        for k, multiplier in enumerate(self.multipliers):
            low, width = self.scramble(hashes, multiplier), 1
            for wanted in self.classes:
                while width < wanted:
                    # Near the end of the block, windows are as long as there is text.
                    low[:-width] = np.minimum(low[:-width], low[width:]) if len(low) > width else low[:-width]
                    width *= 2
                hit, values, members = self.classes[wanted][k]
                at = np.flatnonzero(hit[low >> np.uint32(16)])
                left, right = (np.searchsorted(values, low[at], side=s) for s in ("left", "right"))
                for p, lo, hi in zip(at[right > left], left[right > left], right[right > left], strict=True):
                    # The window may reach into the next document, which then holds the match.
                    for r in {int(row[p]), int(row[min(p + wanted - 1, len(row) - 1)])}:
                        found.update((r, int(item)) for item in members[lo:hi])
        return found

    def short_matches(self, words: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, int]]:
        """(row, item_id) of the items of fewer words than a shingle, each once per row."""
        for size, (wanted, items) in self.short.items():
            hashes, firsts = shingles(words, starts, size)
            at = np.flatnonzero(np.isin(hashes, wanted))
            row = np.searchsorted(firsts, at, side="right") - 1
            for r, shingle in sorted(set(zip(row.tolist(), hashes[at].tolist(), strict=True))):
                yield from ((r, item_id) for item_id in items[shingle])

    def matches(self, column: pa.Array) -> Iterator[tuple[int, int, float]]:
        """(row, item_id, containment) of the items that the texts contain."""
        for lo, _, data, offsets in blocks(column):
            words, starts = word_hashes(data, offsets)
            yield from ((lo + r, item_id, 1.0) for r, item_id in self.short_matches(words, starts))
            hashes, firsts = shingles(words, starts, SHINGLE_WORDS)
            if not len(hashes):
                continue
            row = np.repeat(np.arange(len(offsets) - 1), np.diff(firsts))
            last, own = -1, hashes[:0]
            for r, item in sorted(self.candidates(hashes, row)):
                if r != last:
                    last, own = r, np.unique(hashes[firsts[r] : firsts[r + 1]])
                item_id, wanted = self.items[item]
                share = float(np.isin(wanted, own, assume_unique=True).mean())
                if share >= self.min_containment:
                    yield lo + r, item_id, share


def item_blocks(benchmark: DataFrame, min_containment: float) -> Iterator[ItemIndex]:
    """Indexes over the benchmark's items, each of about BLOCK_ITEMS items at most."""
    parts = benchmark.count() // BLOCK_ITEMS + 1
    for k in range(parts):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == k).select("item_id", "text").collect()
        if rows:
            yield ItemIndex([r["item_id"] for r in rows], [r["text"] for r in rows], min_containment)


def find_contained_items(docs: DataFrame, benchmark: DataFrame, min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """(doc_id, item_id, containment) wherever a document holds that share of an item's shingles.

    Words are compared without case and punctuation.  An item of fewer than
    five words is found wherever these words follow each other; null and
    wordless texts match nothing.  Repeated documents each get their
    rows; an empty table on either side gives no rows.
    """

    def search(index: ItemIndex) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = list(index.matches(batch.column("text")))
                rows = pa.array([f[0] for f in found], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(rows), pa.array([f[1] for f in found], pa.int64()), pa.array([f[2] for f in found], pa.float64())],
                    ["doc_id", "item_id", "containment"],
                )

        return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, MATCHES)

    found: list[DataFrame] = []
    for index in item_blocks(benchmark, min_containment):
        if found:  # stored matches let go of their block, so two are in memory at most
            found[-1] = reliable_checkpoint(found[-1])
        found.append(search(index))
    return reduce(DataFrame.unionAll, found) if found else docs.sparkSession.createDataFrame([], MATCHES)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """``docs`` without the rows whose text contains a benchmark item; columns stay as they are."""

    def without(docs: DataFrame, index: ItemIndex) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(batch.num_rows, bool)
                clean[[row for row, _, _ in index.matches(batch.column("text"))]] = False
                yield batch.filter(pa.array(clean))

        return docs.mapInArrow(run, docs.schema)

    searched = False
    for index in item_blocks(benchmark, min_containment):
        docs = without(reliable_checkpoint(docs) if searched else docs, index)
        searched = True
    return docs


def run_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Find every benchmark item in every document."""
    return find_contained_items(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
