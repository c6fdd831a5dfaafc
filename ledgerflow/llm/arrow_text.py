"""Byte-level access to text columns of Arrow batches, in numpy.

The text operators work on the UTF-8 bytes of a whole batch at once: word
boundaries, word hashes and shingle hashes come from array operations, so no
Python string is made per word.  Batches are cut into blocks of whole rows, so
memory stays near ``block_bytes`` plus the longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
BLOCK_ROWS = 10_000
_BASE = 0x9E3779B97F4A7C15
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the row offsets; null counts as empty."""
    if column.null_count:
        column = pc.fill_null(column, "")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[ends[0] : ends[-1]], ends - ends[0]


def blocks(
    column: pa.Array, block_bytes: int = BLOCK_BYTES, block_rows: int = BLOCK_ROWS
) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a column into (first row, end row, bytes, offsets) of about ``block_bytes``."""
    data, ends = utf8(column)
    lo, n = 0, len(ends) - 1
    while lo < n:
        hi = max(lo + 1, int(np.searchsorted(ends, ends[lo] + block_bytes, side="right")) - 1)
        hi = min(hi, lo + block_rows)
        yield lo, hi, data[ends[lo] : ends[hi]], ends[lo : hi + 1] - ends[lo]
        lo = hi


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, up to ``n``."""
    if len(_powers[0]) <= n:
        size = max(n + 1, BLOCK_BYTES + 1)
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0], _powers[1]


def prefix_hash(data: np.ndarray) -> np.ndarray:
    """Running polynomial hash; ``span_hash`` turns two entries into a substring's hash."""
    up, _ = _power_tables(len(data))
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=out[1:])
    return out


def span_hash(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of data[starts:ends], equal for equal bytes anywhere."""
    _, down = _power_tables(len(prefix))
    return mix((prefix[ends] - prefix[starts]) * down[starts])


def runs(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the true runs of ``mask``, cut at the row ``offsets``."""
    if not len(mask):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    cut = np.zeros(len(mask) + 1, bool)
    cut[offsets] = True
    before = np.concatenate(([False], mask[:-1]))
    after = np.concatenate((mask[1:], [False]))
    return np.flatnonzero(mask & (~before | cut[:-1])), np.flatnonzero(mask & (~after | cut[1:])) + 1


def fold_case(data: np.ndarray) -> np.ndarray:
    """Lower-case A-Z and the two-byte Latin-1 capitals (À to Þ)."""
    out = data + np.where((data >= 65) & (data <= 90), np.uint8(32), np.uint8(0))
    if len(data) > 1:
        second = data[1:]
        capital = (data[:-1] == 0xC3) & (second >= 0x80) & (second <= 0x9E) & (second != 0x97)
        out[1:][capital] += np.uint8(32)
    return out


_LETTER = np.zeros(256, bool)
_LETTER[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of a block, and the offset of each row's first word.

    A word is a run of letters and digits, compared without case; bytes from
    128 up count as letters.
    """
    folded = fold_case(data)
    starts, ends = runs(_LETTER[folded], offsets)
    return span_hash(prefix_hash(folded), starts, ends), np.searchsorted(starts, offsets)


def shingles(words: np.ndarray, firsts: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` consecutive words, and each row's first shingle.

    A row of fewer words has one shingle, all its words; a row without words
    has none.
    """
    counts = np.diff(firsts)
    n = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out_firsts = np.concatenate(([0], np.cumsum(n)))
    row = np.repeat(np.arange(len(counts)), n)
    at = np.arange(out_firsts[-1]) - out_firsts[row] + firsts[row]
    padded = np.concatenate((words, np.zeros(size, np.uint64)))
    total = np.zeros(len(at), np.uint64)
    left = firsts[row + 1] - at
    for k in range(size):
        total = total * np.uint64(_BASE) + np.where(left > k, padded[at + k], np.uint64(k + 1))
    return mix(total), out_firsts
