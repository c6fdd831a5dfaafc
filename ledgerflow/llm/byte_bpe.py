"""Byte-level BPE encoding and decoding by corpus-level merge replay.

Instead of encoding word by word, every batch of texts is treated as one small
corpus: its distinct words are laid out in one array, an inverted index maps
each mergeable token pair to the positions where it stands, and the merges are
replayed once, in rank order.  A merge touches only the positions the index
lists for it and then re-ranks their neighbours.  Texts are put together again
from their words' ids.

Results equal encoding each split-pattern match on its own by lowest rank
first.  Null texts count as empty and give no ids.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

# The split pattern published with the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
_LOOSE_SPACE = re.compile(r" (?!\S)")
_BEFORE_SPACE = re.compile(r"(?= \S)")
_NONE = np.int32(2**31 - 1)
ENCODED = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string, ids array<int>"


def read_ranks(path: str) -> list[bytes]:
    """The vocabulary of a rank file: token bytes in rank order."""
    with open(path, "rb") as f:
        pairs = [line.split() for line in f if line.strip()]
    ranks = {int(rank): base64.b64decode(token) for token, rank in pairs}
    return [ranks[k] for k in range(len(ranks))]


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate values[start:start+length] for every pair, in order."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.repeat(starts - (ends - lengths), lengths) + np.arange(total)]


def distinct(values: np.ndarray) -> np.ndarray:
    """The values in order, each once."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])]


class Numbering(dict):
    """Gives each new key the next number."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number


class MergeReplay:
    """Encodes many distinct words at once by replaying merges in rank order."""

    def __init__(self, vocabulary: list[bytes]):
        self.rank = {token: k for k, token in enumerate(vocabulary)}
        self.size = len(vocabulary)
        self.single = np.array([self.rank[bytes([b])] for b in range(256)], np.int32)
        keys, merged = [], []
        for token, k in self.rank.items():
            for cut in range(1, len(token)):
                a, b = self.rank.get(token[:cut]), self.rank.get(token[cut:])
                if a is not None and b is not None:
                    keys.append(a * (self.size + 1) + b)
                    merged.append(k)
        order = np.argsort(np.array(keys, np.int64))
        self.keys = np.append(np.array(keys, np.int64)[order], np.int64(2**62))
        self.merged = np.append(np.array(merged, np.int32)[order], _NONE)

        self.lengths = np.array([len(t) for t in vocabulary], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(vocabulary), np.uint8)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that each pair merges into, or none."""
        keys = left.astype(np.int64) * (self.size + 1) + right
        at = np.searchsorted(self.keys, keys)
        return np.where(self.keys[at] == keys, self.merged[at], _NONE)

    def encode_word(self, word: bytes) -> list[int]:
        """One word merged step by step: lowest rank first, leftmost on ties."""
        parts = [bytes([b]) for b in word]
        while len(parts) > 1:
            rank, at = min((self.rank.get(parts[k] + parts[k + 1], self.size), k) for k in range(len(parts) - 1))
            if rank == self.size:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return [self.rank[p] for p in parts]

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, concatenated, and the number of ids of each."""
        lengths = np.array([len(w) for w in words], np.int64)
        n = int(lengths.sum())
        if n == 0:
            return np.zeros(0, np.int32), np.zeros(len(words), np.int64)
        word_of = np.repeat(np.arange(len(words)), lengths)
        # Position n stands for "no neighbour"; its token pairs with nothing.
        token = np.append(self.single[np.frombuffer(b"".join(words), np.uint8)], np.int32(self.size))
        after = np.arange(1, n + 2, dtype=np.int64)
        after[:n][np.append(word_of[1:] != word_of[:-1], True)] = n
        before = np.arange(-1, n, dtype=np.int64)
        before[:n][np.append(True, word_of[1:] != word_of[:-1])] = n
        after[n] = before[n] = n
        rank = np.append(self.pair_ranks(token[:n], token[after[:n]]), _NONE)

        order = np.argsort(rank[:n], kind="stable")
        bounds = np.searchsorted(rank[:n][order], np.arange(self.size + 1))
        later: dict[int, list[np.ndarray]] = {}
        redo: set[int] = set()
        alive = np.ones(n, bool)

        def index(at: np.ndarray, current: int) -> None:
            """Re-rank the pairs that start at these positions and enter them in the index."""
            new = self.pair_ranks(token[at], token[after[at]])
            new[at == n] = _NONE
            rank[at] = new
            found = new != _NONE
            if not found.any():
                return
            at, new = at[found], new[found]
            if new.min() <= current:  # its turn has passed: such words are merged step by step
                redo.update(word_of[at[new <= current]].tolist())
            by = np.argsort(new, kind="stable")
            at, new = at[by], new[by]
            cuts = np.flatnonzero(np.append(True, new[1:] != new[:-1]))
            for k, lo in enumerate(cuts.tolist()):
                later.setdefault(int(new[lo]), []).append(at[lo : cuts[k + 1] if k + 1 < len(cuts) else len(at)])

        limits = bounds.tolist()
        for r in range(self.size):
            lo, hi = limits[r], limits[r + 1]
            more = later.pop(r, None)
            if lo == hi and more is None:
                continue
            at = order[lo:hi] if more is None else distinct(np.concatenate([order[lo:hi], *more]))
            at = at[rank[at] == r]
            if not len(at):
                continue
            if len(at) > 1 and (touching := after[at[:-1]] == at[1:]).any():
                # Overlapping pairs, as in "aaa": from the left, every other one merges.
                first = np.append(True, ~touching)
                place = np.arange(len(at))
                at = at[(place - np.maximum.accumulate(np.where(first, place, 0))) % 2 == 0]
            right = after[at]
            beyond = after[right]
            token[at] = r
            alive[right] = False
            rank[right] = _NONE
            after[at] = beyond
            before[beyond] = at
            before[n] = n
            previous = before[at]
            index(np.concatenate((at, previous[previous != n])), r)

        ids, counts = token[:n][alive], np.bincount(word_of[alive], minlength=len(words))
        if redo:
            starts = np.cumsum(counts) - counts
            parts = [ids[s : s + c] for s, c in zip(starts, counts, strict=True)]
            for k in redo:
                parts[k] = np.array(self.encode_word(words[k]), np.int32)
            ids, counts = np.concatenate(parts), np.array([len(p) for p in parts])
        return ids, counts

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes that the ids stand for."""
        return gather(self.bytes, self.starts[ids], self.lengths[ids])


_replays: dict[str, MergeReplay] = {}


def _replay(vocabulary: list[bytes], key: str) -> MergeReplay:
    if key not in _replays:
        _replays.clear()
        _replays[key] = MergeReplay(vocabulary)
    return _replays[key]


def pieces(text: str) -> list[str]:
    """Cut a text before each space that a visible character follows.

    The split pattern always starts a match there, so the pieces can be split
    on their own, and each distinct piece only once.
    """
    if "\0" in text or _LOOSE_SPACE.search(text):
        return _BEFORE_SPACE.split(text)
    return text.replace(" ", "\0 ").split("\0")


def encode_texts(texts: list[str | None], replay: MergeReplay, pattern: regex.Pattern) -> Iterator[np.ndarray]:
    """Token ids of each text."""
    piece_number, word_number = Numbering(), Numbering()
    rows = []
    for text in texts:
        found = pieces(text) if text else []
        rows.append(np.fromiter(map(piece_number.__getitem__, found), np.int32, len(found)))
    words = [pattern.findall(piece) for piece in piece_number]
    flat = np.array([word_number[w] for found in words for w in found], np.int64)
    ids, counts = replay.encode([w.encode("utf-8") for w in word_number])
    starts = np.cumsum(counts) - counts
    # From the words' ids to the pieces' ids, then to the texts'.
    ids, lengths = gather(ids, starts[flat], counts[flat]), counts[flat]
    word_ends = np.cumsum(np.array([len(found) for found in words], np.int64))
    id_ends = np.append(0, np.cumsum(lengths))[word_ends]
    counts = np.diff(id_ends, prepend=0)
    starts = id_ends - counts
    for row in rows:
        yield gather(ids, starts[row], counts[row])


def encode_documents(docs: DataFrame, rank_path: str, keep_ids: bool = True) -> DataFrame:
    """Encode ``docs.text`` and decode the ids again.

    Returns doc_id, n_tokens, ids_sha256 (of the ids as little-endian unsigned
    32-bit integers), decoded_sha256 (of the decoded bytes) and, unless
    ``keep_ids`` is false, the ids.  One row per row of ``docs``; a null or
    empty text has no tokens, repeated rows and further columns change
    nothing.  The vocabulary file is read once, by the driver.
    """
    vocabulary = read_ranks(rank_path)
    key = hashlib.sha256(b"\0".join(vocabulary)).hexdigest()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        replay, pattern = _replay(vocabulary, key), regex.compile(SPLIT_PATTERN)
        for batch in batches:
            n_tokens, id_digests, text_digests, kept = [], [], [], []
            for ids in encode_texts(batch.column("text").to_pylist(), replay, pattern):
                n_tokens.append(len(ids))
                id_digests.append(hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest())
                text_digests.append(hashlib.sha256(replay.decode(ids).tobytes()).hexdigest())
                if keep_ids:
                    kept.append(ids)
            columns = [batch.column("doc_id"), pa.array(n_tokens, pa.int64()), pa.array(id_digests, pa.string()),
                       pa.array(text_digests, pa.string())]
            names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
            if keep_ids:
                ends = np.concatenate(([0], np.cumsum(n_tokens))).astype(np.int32)
                values = np.concatenate(kept) if kept else np.zeros(0, np.int32)
                columns.append(pa.ListArray.from_arrays(ends, values.astype(np.int32)))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names)

    schema = ENCODED if keep_ids else ENCODED.rpartition(",")[0]
    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text").mapInArrow(encode, schema)


def run_byte_bpe(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document with the 50k byte-level vocabulary."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    return encode_documents(spark.read.parquet(f"{folder}/documents.parquet"), ranks, keep_ids=False)
