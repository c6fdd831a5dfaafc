"""Removal of long repeated passages with suffix arrays.

A byte goes if some string of ``length`` bytes that covers it also starts
anywhere else in the corpus.  Such strings are found by suffix sorting, spread
over the cluster by content:

1. Every window of ``length`` bytes has an anchor, the smallest hash of its
   16-byte pieces.  Equal windows have equal anchors wherever they stand, so
   consecutive windows with one anchor form a passage, and passages whose
   anchor stands nowhere else are settled at once.
2. Equal passages are merged.  Most others share an anchor by chance, the more
   the larger the corpus.  Passages that share a window also agree in half of it
   before the anchor or behind it, so those that agree with none are settled too.
   The distinct ones left that share an anchor are
   sorted together in a suffix array, built by two-stage sorting: only suffixes
   smaller than their successors are sorted directly, bucket scans induce the
   rest.  Neighbours in the array that agree in ``length`` bytes are repeats.
3. Too many distinct passages for one array are dealt to several.  Passages that
   share a window agree around their anchor: in half of the window before it or
   in half behind it.  So each is dealt twice, by what stands before its anchor
   and by what stands behind.  Groups that stay large are halved again.

Repeats can also be told by a number of words.  The same search then runs over
texts in which every word is its 4-byte hash, so that words are of one length.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.arrow_text import blocks, prefix_hash, runs, span_hash
from ledgerflow.session import new_work_dir

LENGTH = 400
GRAM = 16
MAX_STARTS = 1024
_PLACE_BITS = np.uint64(24)
_SEGMENT = 1 << 20
PASSAGES_PER_ARRAY = 4000
ARRAY_BYTES = 1 << 20
WORD_BYTES = 4
_SPACE = np.zeros(256, bool)
_SPACE[[*range(9, 14), *range(28, 33)]] = True
_WIDE_SPACE = re.compile(rb"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80")


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of all words: runs without white space."""
    blank = _SPACE[data]
    for found in _WIDE_SPACE.finditer(data):
        blank[found.start() : found.end()] = True
    return runs(~blank, offsets)


def coded(column: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """First row and texts of each block, with every word replaced by its hash of WORD_BYTES bytes, without spaces."""
    for lo, hi, data, offsets in blocks(column):
        starts, ends = word_spans(data, offsets)
        codes = (span_hash(prefix_hash(data), starts, ends) >> np.uint64(32)).astype(np.uint32)
        cuts = (np.searchsorted(starts, offsets) * WORD_BYTES).astype(np.int32)
        yield lo, pa.Array.from_buffers(pa.binary(), hi - lo, [None, pa.py_buffer(cuts), pa.py_buffer(codes)])


def stored(table: DataFrame) -> DataFrame:
    """``table`` written to the shared work folder, in less space than a checkpoint takes."""
    path = f"{new_work_dir(table.sparkSession, 'repeats')}/rows"
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def anchors(data: np.ndarray, length: int) -> np.ndarray:
    """For every window of ``length`` bytes, its smallest 16-byte hash (high bits) and where that stands."""
    words = np.ndarray((len(data) - 7,), "<u8", np.ascontiguousarray(data), strides=(1,))
    grams = words[: len(data) - GRAM + 1] * np.uint64(0x9E3779B97F4A7C15) + words[8:] * np.uint64(0xC2B2AE3D27D4EB4F)
    grams ^= grams >> np.uint64(32)
    grams *= np.uint64(0xD6E8FEB86659FD93)
    low = (grams >> _PLACE_BITS << _PLACE_BITS) | np.arange(len(grams), dtype=np.uint64)
    width, wanted = 1, length - GRAM + 1
    while width < wanted:
        step = min(width, wanted - width)
        low = np.minimum(low[:-step], low[step:])
        width += step
    return low


def contexts(prefix: np.ndarray, begin: int, low: np.ndarray, place: np.ndarray, heads: np.ndarray, good: np.ndarray, length: int) -> pa.ListArray:
    """For each ``good`` passage, hashes of what all its windows with much before the anchor, or with less, hold around it."""
    half = (length - GRAM) // 2 + 1
    marks = place.copy()
    marks[heads] = True
    first = np.flatnonzero(marks)
    last = np.append(first[1:], len(low)) - 1
    owner = np.cumsum(np.isin(first, heads, assume_unique=True)) - 1
    first, last, owner = (x[good[owner]] for x in (first, last, owner))
    spot = (low[first] & np.uint64((1 << 24) - 1)).astype(np.int64)
    before, behind = spot - first >= half, spot - last < half
    at = spot + begin
    hashes = np.zeros((len(first), 2), np.uint64)
    hashes[before, 0] = span_hash(prefix, at[before] - half, at[before] + GRAM)
    hashes[behind, 1] = span_hash(prefix, at[behind], at[behind] + length - half + 1)
    # In periodic text one context follows itself again and again.
    again = np.zeros((len(first), 2), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])[:, None]
    wanted = np.stack((before, behind), axis=1) & ~again
    sizes = np.bincount(owner, wanted.sum(axis=1), len(heads))[good].astype(np.int32)
    return pa.ListArray.from_arrays(np.append(0, np.cumsum(sizes)).astype(np.int32), (hashes[wanted] >> np.uint64(32)).astype(np.uint32).view(np.int32))


def passages(column: pa.Array, length: int = LENGTH) -> Iterator[tuple[np.ndarray | pa.ListArray, ...]]:
    """Cut texts into passages: runs of window starts with one anchor.

    Yields arrays row, start, starts (how many windows begin there), anchor,
    places (how often the anchor stands there), content (a hash of the
    passage's bytes) and contexts (a list of hashes each).  Equal windows have
    equal anchors wherever they stand, and their passages have a context in common.
    """
    for lo, hi, data, offsets in blocks(column):
        n = len(data)
        if n < length:
            continue
        row_of = np.repeat(np.arange(hi - lo), np.diff(offsets))
        prefix = prefix_hash(data)
        for begin in range(0, n - length + 1, _SEGMENT):
            low = anchors(data[begin : begin + _SEGMENT + length - 1], length)
            here = np.arange(begin, begin + len(low))
            inside = offsets[row_of[here] + 1] - here >= length
            # A new place starts a sub-run, a new anchor, text or the limit a passage.
            value = low >> _PLACE_BITS
            place = np.append(True, low[1:] != low[:-1])
            cut = np.append(True, (value[1:] != value[:-1]) | (row_of[here[1:]] != row_of[here[:-1]]) | (inside[1:] != inside[:-1]))
            heads = np.flatnonzero(cut)
            sizes = np.diff(np.append(heads, len(low)))
            parts = -(-sizes // MAX_STARTS)
            if (parts > 1).any():
                extra = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
                heads = np.repeat(heads, parts) + extra * MAX_STARTS
                sizes = np.diff(np.append(heads, len(low)))
            places = np.add.reduceat(place, heads, dtype=np.int64) + ~place[heads]
            good = inside[heads]
            around = contexts(prefix, begin, low, place, heads, good, length)
            heads, sizes, places = heads[good], sizes[good], places[good]
            at = here[heads]
            yield row_of[at] + lo, at - offsets[row_of[at]], sizes, value[heads].astype(np.int64), places, span_hash(prefix, at, at + sizes + length - 1).view(np.int64), around


class SuffixArray:
    """Suffixes of a byte string in order of their first ``depth`` bytes or more."""

    def __init__(self, text: np.ndarray, depth: int):
        self.depth = -(-depth // 8) * 8
        self.n = len(text) + 1
        self.text = np.concatenate((text, np.zeros(self.depth + 521, np.uint8)))
        self.words = np.ndarray((len(self.text) - 7,), ">u8", self.text, strides=(1,)).astype(np.uint64)
        # Hashes of the 16, 32, ... 256 bytes from each position, for long comparisons.
        self.steps = [(8, self.words)]
        while self.steps[-1][0] < 256:
            size, half = self.steps[-1]
            double = half[:-size] * np.uint64(0x9E3779B97F4A7C15) + (half[size:] ^ (half[size:] >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            self.steps.append((2 * size, double))
        self.order = self.induce(self.sort_ascending())

    def sort_ascending(self) -> np.ndarray:
        """Directly sort the suffixes that are smaller than their successors."""
        text = self.text[: self.n + 1]
        change = np.append(text[1:] != text[:-1], True)
        place = np.where(change, np.arange(len(text)), len(text) - 1)
        next_change = np.minimum.accumulate(place[::-1])[::-1][: self.n]
        self.ascending = text[next_change] < text[np.minimum(next_change + 1, self.n)]
        self.ascending[next_change >= self.n - 1] = False
        found = np.flatnonzero(self.ascending)
        key = self.words[found]
        order = np.argsort(key)
        found, key = found[order], key[order]
        same = np.append(False, key[1:] == key[:-1])
        open_ = np.flatnonzero(same | np.append(same[1:], False))
        group = np.cumsum(~same)[open_]
        while len(open_):
            # Compare each suffix with the first of its group, then sort by where and how they part.
            at = found[open_]
            first = at[np.searchsorted(group, group)]
            shared = np.zeros(len(at), np.int64)
            for size, hashes in reversed(self.steps):
                shared += size * (hashes[at + shared] == hashes[first + shared])
            word, other = self.words[at + shared], self.words[first + shared]
            side = np.where(shared >= self.depth, 512, np.where(word < other, shared, 1024 - shared))
            word[side == 512] = 0
            major = group * 1025 + side
            order = np.lexsort((word, major))
            found[open_] = at[order]
            major, word = major[order], word[order]
            same = np.append(False, (major[1:] == major[:-1]) & (word[1:] == word[:-1]))
            tied = (same | np.append(same[1:], False)) & (side[order] != 512)
            open_, group = open_[tied], np.cumsum(~same)[tied]
        return found

    def induce(self, ascending: np.ndarray) -> np.ndarray:
        """Place all other suffixes by scanning the buckets of first bytes in order."""
        first = self.text[ascending]
        bounds = np.searchsorted(first, np.arange(257))
        waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
        waiting[self.text[self.n - 1]].append(np.array([self.n - 1]))
        done = []
        for c in range(256):
            scanned, batch = [], np.concatenate([np.zeros(0, np.int64), *waiting[c]])
            while len(batch):  # runs of one byte place their own predecessors
                scanned.append(batch)
                before = batch[batch > 0] - 1
                batch = before[(self.text[before] == c) & ~self.ascending[before]]
            bucket = np.concatenate([*scanned, ascending[bounds[c] : bounds[c + 1]]])
            done.append(bucket)
            before = bucket[bucket > 0] - 1
            before = before[(self.text[before] > c) & ~self.ascending[before]]
            byte = self.text[before]
            before = before[np.argsort(byte, kind="stable")]
            ends = np.cumsum(np.bincount(byte, minlength=256))
            for b in np.unique(byte).tolist():
                waiting[b].append(before[ends[b - 1] : ends[b]])
        return np.concatenate(done)


def repeated_starts(text: np.ndarray, valid: np.ndarray, length: int) -> np.ndarray:
    """Whether a window of ``length`` bytes that occurs at two ``valid`` positions or more starts at each position."""
    order = SuffixArray(text, length).order
    order = order[order < len(text)]
    order = order[valid[order]]
    window = span_hash(prefix_hash(text), order, order + length)
    same = window[1:] == window[:-1]
    repeated = np.zeros(len(text), bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    return repeated


FOUND = "doc_id long, start int, starts int, worded boolean"
_PIECE = "anchor long, worded boolean, n long, doc_id long, start int, starts int, copies long, piece binary"


def sort_passages(length: int, word_length: int):
    """Find the repeats among passages that arrive ordered by (worded, anchor, part); emits runs of window starts."""

    def search(group: pa.Table) -> pa.RecordBatch:
        # A passage may have been dealt to several of the groups at hand.
        spots = np.stack([group.column(c).to_numpy() for c in ("doc_id", "start")])
        group = group.take(pa.array(np.sort(np.unique(spots, axis=1, return_index=True)[1])))
        pieces, worded = group.column("piece").to_pylist(), group.column("worded")[0].as_py()
        size, step = (word_length, WORD_BYTES) if worded else (length, 1)
        doc_id, start, copies = (group.column(c).to_numpy() for c in ("doc_id", "start", "copies"))
        sizes = np.array([len(p) for p in pieces])
        begins = np.cumsum(sizes) - sizes
        owner = np.repeat(np.arange(len(sizes)), sizes)
        text = np.frombuffer(b"".join(pieces), np.uint8)
        within = np.arange(len(text)) - begins[owner]
        valid = (within <= sizes[owner] - size) & ((start[owner] + within) % step == 0)
        # Passages with copies are known to be repeated as a whole.
        hits = np.flatnonzero(repeated_starts(text, valid, size) & (copies[owner] == 1))
        head = np.flatnonzero(np.append(True, (np.diff(hits) != step) | (np.diff(owner[hits]) != 0))) if len(hits) else hits
        run, at = (np.diff(np.append(head, len(hits))) - 1) * step + 1, hits[head]
        place = (start[owner[at]] + at - begins[owner[at]]).astype(np.int32)
        flags = pa.array(np.full(len(at), worded))
        return pa.RecordBatch.from_arrays([pa.array(doc_id[owner[at]]), pa.array(place), pa.array(run.astype(np.int32)), flags], ["doc_id", "start", "starts", "worded"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, last = [], 0, None
        for batch in batches:
            key = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("worded", "anchor", "part")])
            ends = np.append(np.flatnonzero((key[:, 1:] != key[:, :-1]).any(axis=0)) + 1, key.shape[1])
            lo = 0
            for hi in ends.tolist() if len(batch) else []:
                here = tuple(key[:, lo])
                if held and here != last and (size >= ARRAY_BYTES or here[0] != last[0]):
                    yield search(pa.Table.from_batches(held))
                    held, size = [], 0
                part = batch.slice(lo, hi - lo)
                held.append(part)
                size += pc.sum(pc.binary_length(part.column("piece"))).as_py()
                lo, last = hi, here
        if held:
            yield search(pa.Table.from_batches(held))

    return run


def find_passages(docs: DataFrame, length: int, words: int | None) -> DataFrame:
    """The passages of every text, and with ``words`` those of its coded words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = batch.column("text")
            found = ((0, False, p) for p in passages(text, length))
            coded_found = ((lo, True, p) for lo, part in coded(text) for p in passages(part, words * WORD_BYTES)) if words else ()
            for lo, worded, (row, start, starts, anchor, places, content, around) in chain(found, coded_found):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(row + lo)), pa.array(np.full(len(row), worded)), pa.array(start.astype(np.int32)),
                     pa.array(starts.astype(np.int32)), pa.array(anchor), pa.array(places.astype(np.int32)), pa.array(content), around],
                    ["doc_id", "worded", "start", "starts", "anchor", "places", "content", "contexts"],
                )

    schema = "doc_id long, worded boolean, start int, starts int, anchor long, places int, content long, contexts array<int>"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def with_partners(texts: DataFrame) -> DataFrame:
    """The distinct passages that may share a window with another one, or hold one twice, and ``n``, how many of them share the anchor."""
    key, spot = ["anchor", "worded"], ["doc_id", "start", "starts", "copies"]
    around = texts.select(*key, *spot, F.explode("contexts").alias("context"))
    common = around.groupBy(*key, "context").agg(F.count("*").alias("size")).where("size > 1").drop("size")
    meeting = around.join(common, [*key, "context"]).select(*key, *spot)
    periodic = texts.where("places > 1 and copies = 1").select(*key, *spot)
    kept = stored(meeting.unionByName(periodic).distinct())
    return kept.join(kept.groupBy(*key).agg(F.count("*").alias("n")), key)


def take_pieces(packed: DataFrame, wanted: DataFrame, length: int, word_length: int) -> DataFrame:
    """The bytes of the wanted passages (anchor, worded, n, doc_id, start, starts, copies); each text is unpacked once."""
    spot = ["anchor", "worded", "n", "start", "starts", "copies"]
    listed = wanted.groupBy("doc_id").agg(F.collect_list(F.struct(*spot)).alias("spots"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for doc_id, body, spots in zip(batch.column("doc_id"), batch.column("body"), batch.column("spots"), strict=True):
                text = unpack(body.as_py())
                values = spots.values
                worded = values.field("worded").to_numpy(zero_copy_only=False)
                codes = b"".join(part[0].as_py() for _, part in coded(pa.array([text.decode()]))) if worded.any() else b""
                begin, starts = values.field("start").to_numpy(), values.field("starts").to_numpy()
                end = begin + starts + np.where(worded, word_length, length) - 1
                pieces = [(codes if w else text)[a:b] for w, a, b in zip(worded.tolist(), begin.tolist(), end.tolist(), strict=True)]
                columns = {name: values.field(name) for name in spot} | {"doc_id": pa.array([doc_id.as_py()] * len(values), pa.int64()), "piece": pa.array(pieces, pa.binary())}
                names = [part.split()[0] for part in _PIECE.split(", ")]
                yield pa.RecordBatch.from_arrays([columns[name] for name in names], names)

    return packed.join(listed, "doc_id").select("doc_id", "body", "spots").mapInArrow(run, _PIECE)


def deal(pieces: DataFrame, length: int, word_length: int) -> tuple[DataFrame, DataFrame]:
    """Split the passages of anchors that have too many of them, by what stands around the anchor.

    A window that holds an anchor has ``a`` bytes before it.  Passages that
    share a window with ``a`` between ``lo`` and ``hi`` agree in the ``lo`` bytes before the
    anchor and in those that every such window has behind it.  Each step
    halves the ranges of the groups that are still too large.  A range of one
    number is a single window, which needs no sorting.

    Returns the passages with their ``part``, and the runs found without sorting.
    """

    def halve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, keys, ranges, places = [], [], [], []
            columns = (batch.column(c).to_pylist() for c in ("piece", "worded", "lo", "hi", "part"))
            for k, (piece, worded, lo, hi, part) in enumerate(zip(*columns, strict=True)):
                size = word_length if worded else length
                low = anchors(np.frombuffer(piece, np.uint8), size)
                spots = np.unique(low & np.uint64((1 << 24) - 1)).tolist()
                middle = (lo + hi) // 2
                for first, last in {(lo, middle), (min(middle + 1, hi), hi)}:
                    seen = {}
                    for spot in spots:
                        end = spot + size - last
                        if spot >= first and end <= len(piece):
                            context = piece[spot - first : end]
                            seen.setdefault(hashlib.blake2b(context + first.to_bytes(4, "little"), digest_size=8).digest(), spot - first)
                    rows += [k] * len(seen)
                    keys += [int.from_bytes(key, "little", signed=True) for key in seen]
                    ranges += [(first, last)] * len(seen)
                    places += seen.values()
            lows, highs = (pa.array([r[i] for r in ranges], pa.int32()) for i in range(2))
            kept = batch.select(_NAMES).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(keys, pa.int64()), lows, highs, pa.array(places, pa.int32())], [*_NAMES, "part", "lo", "hi", "place"])

    group, dealt_ddl = ["anchor", "worded", "part"], f"{_PIECE}, part long, lo int, hi int, place int"
    whole = F.when(F.col("worded"), word_length).otherwise(length) - GRAM
    # Repeats inside one passage need no partner.
    fitting, single = pieces.withColumn("part", F.xxhash64("doc_id", "start")), None
    level = pieces.select("*", F.lit(0).cast("long").alias("part"), F.lit(0).alias("lo"), whole.cast("int").alias("hi"))
    while not level.isEmpty():
        dealt = stored(level.mapInArrow(halve, dealt_ddl))
        sizes = dealt.groupBy(*group).agg(F.count("*").alias("size")).where("size > 1")
        dealt = dealt.join(stored(sizes), group)
        alone = dealt.where(f"lo = hi and copies = 1 and (not worded or (start + place) % {WORD_BYTES} = 0)")
        alone = alone.select("doc_id", (F.col("start") + F.col("place")).alias("start"), F.lit(1).alias("starts"), "worded")
        single = alone if single is None else single.unionAll(alone)
        fits = F.col("size") <= PASSAGES_PER_ARRAY
        fitting = fitting.unionByName(dealt.where(fits & F.expr("lo < hi")).select(*fitting.columns))
        level = dealt.where(~fits & F.expr("lo < hi")).drop("size", "place")
    return fitting, single


_NAMES = [part.split()[0] for part in _PIECE.split(", ")]


def repeated_spans(docs: DataFrame, packed: DataFrame, length: int, words: int | None) -> DataFrame:
    """(doc_id, start, starts, worded): runs of window starts whose windows occur elsewhere too.

    Where ``worded``, places are in the coded words of the texts, and of the
    starts in a run those at multiples of WORD_BYTES count.
    """
    word_length = (words or 0) * WORD_BYTES
    every = stored(find_passages(docs, length, words))
    key = ["anchor", "worded"]
    shared = every.groupBy(*key).agg(
        F.sum("places").alias("places"), F.count("*").alias("n"), (F.min("content") != F.max("content")).alias("mixed")
    )
    shared = shared.where("places > 1").select(*key, "mixed", (F.col("places") > F.col("n")).alias("periodic"))
    found = stored(every.join(shared, key))

    texts = found.groupBy(*key, "content").agg(
        F.min(F.struct("doc_id", "start", "starts")).alias("first"), F.count("*").alias("copies"),
        *[F.first(c).alias(c) for c in ("mixed", "periodic", "places", "contexts")],
    )
    texts = stored(texts.select(*key, "content", "first.*", "copies", "mixed", "periodic", "places", "contexts"))
    copied = texts.where("copies > 1").select(*key, "content")
    whole = found.join(copied, [*key, "content"], "left_semi").select("doc_id", "start", "starts", "worded")

    wanted = stored(with_partners(texts.where("mixed or (periodic and copies = 1)")))
    fits = F.col("n") <= PASSAGES_PER_ARRAY
    pieces = take_pieces(packed, wanted.where(fits), length, word_length).withColumn("part", F.lit(0).cast("long"))
    found_alone = None
    if not wanted.where(~fits).isEmpty():
        large, found_alone = deal(stored(take_pieces(packed, wanted.where(~fits), length, word_length)), length, word_length)
        pieces = pieces.unionByName(large)
    order = ["worded", "anchor", "part"]
    dealt = pieces.select(*order, "doc_id", "start", "copies", "piece").repartition(*order).sortWithinPartitions(*order)
    runs = stored(dealt.mapInArrow(sort_passages(length, word_length), FOUND))
    return whole.unionAll(runs) if found_alone is None else whole.unionAll(runs).unionAll(found_alone)


def pack(docs: DataFrame) -> DataFrame:
    """``docs`` with the UTF-8 text compressed as ``body``, for shuffles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squeeze = zstandard.ZstdCompressor(level=1).compress
        for batch in batches:
            body = pa.array([squeeze(t.as_buffer() if len(t.as_buffer()) else b"") for t in batch.column("text")], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), body, batch.column("others")], ["doc_id", "body", "others"])

    return docs.mapInArrow(run, f"doc_id long, body binary, others {docs.schema['others'].dataType.simpleString()}")


def remove_repeats(docs: DataFrame, length: int = LENGTH, words: int | None = None, cut_words: bool = True) -> DataFrame:
    """Cut every repeated passage out of the texts of ``docs`` (doc_id, text).

    A passage of ``length`` bytes or more counts, and with ``words`` also one of
    so many words, however short they are and whatever white space parts them.
    Without ``cut_words`` the latter are only counted.

    Returns doc_id, n_bytes, n_removed, n_spans (removed runs), kept_sha256 (of
    the remaining bytes), repeated_words (how many stand in
    repeated passages of ``words`` words; 0 without ``words``), text (what remains, without characters cut in two)
    and others, a struct of all further columns of ``docs``.  Texts are UTF-8
    bytes, null ones empty; all copies of a passage go, also within one text.
    doc_id is unique.
    """
    others = F.struct(*(docs[c] for c in docs.columns if c not in ("doc_id", "text")) or [F.lit(None).alias("none")])
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"), others.alias("others"))
    packed = pack(docs)
    spans = repeated_spans(docs, packed, length, words).groupBy("doc_id").agg(F.collect_list(F.struct("start", "starts", "worded")).alias("spans"))

    def covered(size: int, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        edge = np.zeros(size + 1, np.int32)
        np.add.at(edge, begin, 1)
        np.add.at(edge, end, -1)
        return np.cumsum(edge)[:-1] > 0

    def gone_bytes(data: np.ndarray, found: pa.StructArray) -> tuple[np.ndarray, int]:
        """Whether each byte goes, and how many words stand in repeated passages of ``words`` words."""
        start, starts, worded = (found.field(k).to_numpy(zero_copy_only=False) for k in range(3))
        begin, end, repeated = start[~worded], (start + starts)[~worded] + (length - 1), 0
        if worded.any():
            first, last = -(-start[worded] // WORD_BYTES), (start + starts - 1)[worded] // WORD_BYTES
            first, last = first[first <= last], last[first <= last]
            word_starts, word_ends = word_spans(data, np.array([0, len(data)]))
            repeated = int(covered(len(word_starts), first, last + words).sum())
            if cut_words:
                begin, end = np.append(begin, word_starts[first]), np.append(end, word_ends[last + words - 1])
        return covered(len(data), begin, end), repeated

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            rows = []
            for body, found in zip(batch.column("body"), batch.column("spans"), strict=True):
                data = unpack(body.as_py())
                if not found.is_valid:
                    rows.append((len(data), 0, 0, 0, data))
                    continue
                gone, repeated = gone_bytes(np.frombuffer(data, np.uint8), found.values)
                kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
                rows.append((len(data), len(data) - len(kept), int((gone & ~np.append(False, gone[:-1])).sum()), repeated, kept))
            columns = [pa.array([r[k] for r in rows], pa.int64()) for k in range(4)]
            digests = pa.array([hashlib.sha256(r[4]).hexdigest() for r in rows], pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *columns[:3], digests, columns[3], pa.array([r[4].decode("utf-8", "ignore") for r in rows], pa.string()), batch.column("others")],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "repeated_words", "text", "others"],
            )

    kind = docs.schema["others"].dataType.simpleString()
    schema = f"doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, repeated_words long, text string, others {kind}"
    return packed.join(spans, "doc_id", "left").mapInArrow(cut, schema)


def run_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove all passages of 400 bytes or more that occur more than once in the documents.

    Words in repeated passages of over 50 words are counted beside that.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs, words=51, cut_words=False).drop("text", "others")
