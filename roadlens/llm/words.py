"""Words of many texts at once, as 64-bit hashes.

Tasks receive texts as Arrow batches. Cutting them into words and hashing each word in a
Python loop would dominate every job here, so the functions below work on the batch's byte
buffer with numpy: a word's hash is a polynomial over its bytes, read off a running sum.
Buffers are handled in pieces of about ``PIECE`` bytes, which bounds the memory of a task
whatever the length of a text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_SPACE = 32


def byte_table(is_word_byte: Callable[[int], bool]) -> bytes:
    """A translation table that lower-cases A-Z and turns every byte outside words into a space."""
    lower = bytes(range(256)).lower()
    return bytes(b if is_word_byte(b) else _SPACE for b in lower)


# Words are runs without ASCII white space.
SPACED_WORDS = byte_table(lambda b: b != _SPACE and not 9 <= b <= 13)
# Words are runs of ASCII letters and digits and of any non-ASCII characters.
PLAIN_WORDS = byte_table(lambda b: chr(b).isalnum() if b < 128 else True)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, grown on demand."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, PIECE + 1)
            bases = [np.full(size, b, np.uint64) for b in (_BASE, pow(_BASE, -1, 1 << 64))]
            for b in bases:
                b[0] = 1
            cls.up, cls.down = (np.multiply.accumulate(b) for b in bases)
        return cls.up, cls.down


def text_buffer(column: pa.Array, table: bytes) -> tuple[bytes, np.ndarray]:
    """The bytes of a text column put through ``table``, and each text's bounds; null is empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = memoryview(raw)[bounds[0] : bounds[-1]] if raw is not None and len(bounds) else b""
    return bytes(data).translate(table), bounds - bounds[0] if len(bounds) else np.zeros(1, np.int64)


def _pieces(data: bytes, bounds: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut the buffer between words, about every ``PIECE`` bytes."""
    at = 0
    while at < len(data):
        end = at + PIECE
        if end < len(data):
            cut = max(data.rfind(b" ", at, end) + 1, int(bounds[np.searchsorted(bounds, end, "right") - 1]))
            if cut <= at:  # one word fills the piece: take all of it
                gap = data.find(b" ", end)
                cut = min(gap if gap >= 0 else len(data), int(bounds[np.searchsorted(bounds, end, "left")]))
            end = cut
        yield at, min(end, len(data))
        at = end


def slices(batches: Iterable[pa.RecordBatch], column: int, size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``size`` bytes of text, or one row, to bound a task's memory."""
    for batch in batches:
        total = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(total, (total[at - 1] if at else 0) + size, "right")))
            yield batch.slice(at, end - at)
            at = end


class Words(NamedTuple):
    """All words of all texts in order."""

    hashes: np.ndarray
    bounds: np.ndarray  # text i has the words bounds[i] to bounds[i + 1]
    starts: np.ndarray  # first byte of each word in the batch's buffer
    heads: np.ndarray  # one row per asked length: hashes of the words' first bytes


def hashed_words(column: pa.Array, table: bytes = SPACED_WORDS, heads: Sequence[int] = ()) -> Words:
    """Cut texts into words; a null text has none. Longer words than a head's length share its hash if they begin alike."""
    data, bounds = text_buffer(column, table)
    hashes, starts, begins = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros((len(heads), 0), np.uint64)]
    for at, end in _pieces(data, bounds):
        part = np.frombuffer(data, np.uint8, end - at, at)
        up, down = _Powers.upto(len(part) + 1)
        edge = np.zeros(len(part) + 1, bool)
        edge[bounds[np.searchsorted(bounds, at) : np.searchsorted(bounds, end, "right")] - at] = True
        edge[0] = edge[-1] = True
        inside = part != _SPACE
        first = inside & edge[:-1]
        first[1:] |= inside[1:] & ~inside[:-1]
        last = inside & edge[1:]
        last[:-1] |= inside[:-1] & ~inside[1:]
        a, b = np.flatnonzero(first), np.flatnonzero(last) + 1
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((part + np.uint64(1)) * up[: len(part)], out=sums[1:])
        hashes.append(mix((sums[b] - sums[a]) * down[a]))
        starts.append(a + at)
        begins.append(np.array([mix((sums[np.minimum(a + k, b)] - sums[a]) * down[a]) for k in heads], np.uint64).reshape(len(heads), len(a)))
    at = np.concatenate(starts)
    return Words(np.concatenate(hashes), np.searchsorted(at, bounds), at, np.concatenate(begins, axis=1))


def shingles(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within each text, with their bounds.

    A text with fewer words, but not none, gives its whole sequence as one shingle.
    """
    n = np.diff(bounds)
    runs = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    new = np.concatenate([[0], np.cumsum(runs)])
    start = np.arange(new[-1]) + np.repeat(bounds[:-1] - new[:-1], runs)
    length = np.repeat(np.minimum(n, size), runs)
    out = mix(length.astype(np.uint64))
    for k in range(size):
        has = length > k
        out[has] = mix(out[has] * np.uint64(_BASE) + words[start[has] + k])
    return out, new
