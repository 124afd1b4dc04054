"""Words of Arrow text columns, found and hashed in whole batches.

A word is a run of bytes other than space and the control characters tab to
carriage return.  A-Z are folded to a-z before hashing.  All work is done on the
column's bytes with NumPy, so the cost per word is a few dozen nanoseconds and
does not depend on how the text is cut into rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes hashed at a time; bounds the working memory for any text length.
SPAN_BYTES = 1 << 20

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

FOLD = np.arange(256, dtype=np.uint8)
FOLD[ord("A"):ord("Z") + 1] += 32

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20240607)).integers(1, 2**63, 256, dtype=np.uint64)[FOLD]
_POWERS: list[np.ndarray] = []


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n of the hash base and of its inverse, modulo 2**64."""
    if not _POWERS or len(_POWERS[0]) <= n:
        size = max(n + 1, SPAN_BYTES + 4096)
        inverse = np.uint64(pow(int(_BASE), -1, 2**64))
        for k, factor in enumerate((_BASE, inverse)):
            values = np.full(size, factor, dtype=np.uint64)
            values[0] = 1
            with np.errstate(over="ignore"):
                values = np.multiply.accumulate(values)
            _POWERS[k:k + 1] = [values]
    return _POWERS[0], _POWERS[1]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over their whole range."""
    with np.errstate(over="ignore"):
        values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@dataclass
class Words:
    """Words of a text column: ``hashes[first[r]:first[r + 1]]`` belong to row ``r``."""

    data: np.ndarray
    rows: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all rows of a string column and the row offsets into them; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    rows = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[rows[0]:rows[-1]], rows - rows[0]


def word_bounds(data: np.ndarray, rows: np.ndarray, between: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of all runs of bytes not in ``between``; a row's end also ends its last run."""
    inside = ~between[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[rows] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | edge[1:-1]
    ends = inside
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def hash_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, heads: tuple[int, ...] = ()) -> np.ndarray:
    """64-bit hash of every slice ``data[start:end]``; slices are in order and do not overlap.

    With ``heads``, returns a further row for each of these lengths: the hash of
    the slice's first bytes, or of all of it if it is shorter.
    """
    out = np.empty((1 + len(heads), len(starts)), dtype=np.uint64)
    at = 0
    while at < len(starts):
        low = starts[at]
        stop = max(at + 1, int(np.searchsorted(ends, low + SPAN_BYTES, side="right")))
        span = data[low:ends[stop - 1]]
        power, inverse = _powers(len(span))
        with np.errstate(over="ignore"):
            sums = np.zeros(len(span) + 1, dtype=np.uint64)
            np.cumsum(_BYTE_VALUES[span] * power[:len(span)], out=sums[1:])
            s, e = starts[at:stop] - low, ends[at:stop] - low
            for k, length in enumerate((None, *heads)):
                end = e if length is None else np.minimum(s + length, e)
                out[k, at:stop] = mix((sums[end] - sums[s]) * inverse[s] + (end - s).astype(np.uint64))
        at = stop
    return out if heads else out[0]


def split_words(column: pa.Array) -> Words:
    """All words of a text column with their 64-bit hashes."""
    data, rows = text_bytes(column)
    starts, ends = word_bounds(data, rows)
    return Words(data, rows, np.searchsorted(starts, rows), starts, ends, hash_slices(data, starts, ends))


def row_slices(column: pa.Array, limit: int = 2 * SPAN_BYTES) -> list[tuple[int, int]]:
    """Cut a text column into runs of rows of at most ``limit`` bytes; a longer text is a run of its own."""
    _, rows = text_bytes(column)
    cuts, at = [], 0
    while at < len(column):
        stop = max(at + 1, int(np.searchsorted(rows, rows[at] + limit, side="right")) - 1)
        cuts.append((at, stop))
        at = stop
    return cuts


def shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ``width``-word runs within rows, with row bounds into them.

    A row with fewer words has its whole word sequence as its only shingle; a
    row without words has none.
    """
    counts = np.diff(words.first)
    sizes = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    first = np.concatenate([[0], np.cumsum(sizes)])
    row = np.repeat(np.arange(len(sizes)), sizes)
    at = words.first[row] + np.arange(first[-1]) - first[row]
    end = words.first[row + 1]
    out = np.full(len(at), 0x2545F4914F6CDD1D, dtype=np.uint64)
    with np.errstate(over="ignore"):
        for k in range(width):
            there = at + k < end
            word = np.where(there, words.hashes[np.minimum(at + k, max(len(words.hashes) - 1, 0))], np.uint64(0)) if len(at) else out
            out = np.where(there, (out ^ word) * np.uint64(0xD6E8FEB86659FD93) + np.uint64(k + 1), out)
            out ^= out >> np.uint64(32)
    return mix(out), first
