"""Runs of repeated words, as broken pages and stuck generators leave them in texts.

A run is a stretch of words with a period q: words q apart are equal. Candidate periods come
from internal pattern matching. A stretch of at least 2q words holds a block whose start is a
multiple of its length B, a power of two, and a copy of that block q words on. So each dyadic
block is searched for in the windows next to it. A suffix array keeps all places of a block
together, and a wavelet tree over it gives those inside a window in order. In so short a window
they lie in an arithmetic progression, of which the first two places and their number are enough.
Each candidate is extended to both sides as far as words repeat.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm.words import slices

# Runs of fewer words aren't counted.
MIN_WORDS = 12
# Text handled at once in a task, unless a single text is longer.
_SLICE = 2 << 20


class Blocks:
    """Stretches of 1, 2, 4, ... words of a sequence, each named by where its copies start in the suffix array.

    ``names[k][i]`` names the 2**k words from i on, and ``copies[k][i]`` counts the places of the
    same words. The last symbol must occur once.
    """

    def __init__(self, symbols: np.ndarray):
        n = len(symbols)
        order = np.argsort(symbols, kind="stable")
        self.names, self.copies = [], []
        name, copies = np.zeros(n, np.int64), np.ones(n, np.int64)
        self._name(order, symbols[order], np.zeros(n, np.int64), name, copies)
        while True:
            self.names.append(name)
            self.copies.append(copies)
            open_ = np.flatnonzero(copies > 1)
            if not len(open_):
                break
            # Only places that have copies so far are sorted further, by the words that follow.
            follow = name[open_ + (1 << (len(self.names) - 1))]
            order = np.argsort(name[open_] * n + follow)
            at, name, copies = open_[order], name.copy(), copies.copy()
            self._name(at, self.names[-1][at] * n + follow[order], self.names[-1][at], name, copies)
        self.suffixes = np.empty(n, np.int64)
        self.suffixes[name] = np.arange(n)

    @staticmethod
    def _name(at: np.ndarray, keys: np.ndarray, base: np.ndarray, name: np.ndarray, copies: np.ndarray) -> None:
        """Name sorted places by their keys; ``base`` is where each one's former group starts."""
        i = np.arange(len(at))
        new = np.diff(keys, prepend=keys[0] - 1) != 0
        group = np.maximum.accumulate(np.where(np.diff(base, prepend=base[0] - 1) != 0, i, 0))
        starts = np.flatnonzero(new)
        sizes = np.diff(np.append(starts, len(at)))
        name[at] = base + np.repeat(starts, sizes) - group
        copies[at] = np.repeat(sizes, sizes)

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Number of equal words from a and from b on."""
        found = np.zeros(len(a), np.int64)
        for k in range(len(self.names) - 1, -1, -1):
            found += (self.names[k][a + found] == self.names[k][b + found]).astype(np.int64) << k
        return found

    def common_before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Number of equal words before a < b, which end where the sequence starts."""
        found = np.zeros(len(a), np.int64)
        for k in range(len(self.names) - 1, -1, -1):
            x, y = a - found - (1 << k), b - found - (1 << k)
            found += ((x >= 0) & (self.names[k][np.maximum(x, 0)] == self.names[k][np.maximum(y, 0)])).astype(np.int64) << k
        return found


class WaveletTree:
    """Answers for many ranges of a sequence of numbers at once: how many are smaller, and which is the k-th."""

    def __init__(self, values: np.ndarray):
        self.levels = []
        for bit in range(int(len(values)).bit_length() - 1, -1, -1):
            zero = (values >> bit) & 1 == 0
            zeros = np.concatenate([[0], np.cumsum(zero)]).astype(np.int32)
            self.levels.append((bit, zeros))
            values = np.concatenate([values[zero], values[~zero]])

    def smaller(self, low: np.ndarray, high: np.ndarray, than: np.ndarray) -> np.ndarray:
        """How many numbers at places low to high - 1 are smaller than ``than``."""
        found = np.zeros(len(low), np.int64)
        for bit, zeros in self.levels:
            a, b = zeros[low], zeros[high]
            one = (than >> bit) & 1 == 1
            found += np.where(one, b - a, 0)
            low, high = np.where(one, zeros[-1] + low - a, a), np.where(one, zeros[-1] + high - b, b)
        return found

    def smallest(self, low: np.ndarray, high: np.ndarray, k: np.ndarray) -> np.ndarray:
        """The number at places low to high - 1 that has k smaller ones there."""
        found = np.zeros(len(low), np.int64)
        for bit, zeros in self.levels:
            a, b = zeros[low], zeros[high]
            one = k >= b - a
            found += one.astype(np.int64) << bit
            k = np.where(one, k - (b - a), k)
            low, high = np.where(one, zeros[-1] + low - a, a), np.where(one, zeros[-1] + high - b, b)
        return found


def _candidates(blocks: Blocks) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and the distances at which the block that starts there is repeated."""
    n, tree = len(blocks.suffixes), None
    for k in range(1, len(blocks.names)):
        size = 1 << k
        at = np.arange(0, n, size)
        at = at[blocks.copies[k][at] > 1]
        if not len(at):
            continue
        tree = tree or WaveletTree(blocks.suffixes)
        # Distances 2 * size - 1 to 4 * size - 2; the smallest blocks also take those below.
        nearest, end = 1 if k == 1 else 2 * size - 1, 4 * size - 1
        low = blocks.names[k][at]
        high = low + blocks.copies[k][at]
        until = tree.smaller(low, high, np.minimum(at + nearest, n))
        repeated = tree.smaller(low, high, np.minimum(at + end, n)) > until
        at, low, high, until = at[repeated], low[repeated], high[repeated], until[repeated]
        # In windows of ``size`` places the copies of a block are equally far apart.
        for first in range(nearest, end, size):
            before, until = until, tree.smaller(low, high, np.minimum(at + first + size, n))
            number = until - before
            some = number > 0
            start, a, b, before, number = at[some], low[some], high[some], before[some], number[some]
            one = tree.smallest(a, b, before)
            step = np.where(number > 1, tree.smallest(a, b, np.minimum(before + 1, b - a - 1)) - one, 1)
            # Copies that only continue the block's own short period give no new one.
            more = np.flatnonzero(number > 2)
            within = blocks.common(start[more], start[more] + step[more]) >= one[more] - start[more]
            number[more[within & ((one[more] - start[more]) % step[more] == 0)]] = 0
            nth = np.arange(number.sum()) - np.repeat(np.cumsum(number) - number, number)
            yield np.repeat(start, number), np.repeat(one - start, number) + nth * np.repeat(step, number)


def find_runs(symbols: np.ndarray, min_words: int = MIN_WORDS) -> np.ndarray:
    """All runs in a sequence whose last symbol occurs once: rows of start, length and smallest period.

    A run has at least ``min_words`` symbols (12 or more) and two periods, and can't be extended.
    """
    blocks = Blocks(symbols)
    found = [np.zeros((0, 3), np.int64)]
    for at, period in _candidates(blocks):
        start = at - blocks.common_before(at, at + period)
        length = at + period + blocks.common(at, at + period) - start
        long = length >= np.maximum(min_words, 2 * period)
        found.append(np.stack([start, length, period], axis=1)[long])
    rows = np.concatenate(found)
    # A stretch with several periods counts with the smallest.
    rows = rows[np.lexsort((rows[:, 2], rows[:, 1], rows[:, 0]))]
    rows = rows[np.any(np.diff(rows[:, :2], axis=0, prepend=-1) != 0, axis=1)]
    return rows[np.lexsort((rows[:, 2], rows[:, 0]))]


def _text_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, 1, _SLICE):
        words = [text.encode().split() if text else [] for text in batch.column(1).to_pylist()]
        sizes = np.array([len(w) for w in words], np.int64)
        coded = pa.array(chain.from_iterable(words), pa.binary()).dictionary_encode()
        n, kinds = int(sizes.sum()), len(coded.dictionary) + 1
        text = np.repeat(np.arange(len(words)), sizes)
        # Each text has symbols of its own and one that ends it, so that nothing repeats across texts.
        symbols = np.empty(n + len(words), np.int64)
        symbols[np.arange(n) + text] = coded.indices.to_numpy() + text * kinds
        ends = np.cumsum(sizes + 1) - 1
        symbols[ends] = np.arange(1, len(words) + 1) * kinds - 1
        runs = find_runs(symbols)
        first = ends - sizes
        owner = np.searchsorted(ends, runs[:, 0])
        drop = np.zeros(len(symbols) + 1, np.int64)
        np.add.at(drop, runs[:, 0] + runs[:, 2], 1)
        np.subtract.at(drop, runs[:, 0] + runs[:, 1], 1)
        keep = np.cumsum(drop) == 0
        rest = [b" ".join(compress(w, keep[a : a + len(w)]) if i else w) for w, a, i in zip(words, first, np.bincount(owner, minlength=len(words)), strict=True)]
        runs[:, 0] -= first[owner]
        rows = pa.StructArray.from_arrays([pa.array(runs[:, i]) for i in range(3)], ["start", "length", "period"])
        bounds = pa.array(np.searchsorted(owner, np.arange(len(words) + 1)), pa.int32())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes), pa.ListArray.from_arrays(bounds, rows), pa.array(rest, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "runs", "collapsed"])


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Runs of repeated words in every whole text: doc_id, n_words, runs and collapsed.

    Words are cut at ASCII white space. ``runs`` lists start (a word's number from 0), length
    and smallest period of every run of at least twelve words and two periods, by start and then
    period. ``collapsed`` is the text with only the first period of each run, its words joined
    by single spaces. Null and empty texts have no words, no runs and an empty ``collapsed``.
    Repeated rows are searched apart; other columns aren't read.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(_text_runs, f"doc_id {kind}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
