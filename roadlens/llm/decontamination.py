"""Benchmark contamination: a prefix-filtered join of documents with windows of benchmark items.

A window is a run of consecutive item words. A document holds it only if it holds every shingle
of the window, so one shingle, the rarest in the corpus, is prefix enough to find all places
where the window may occur. Each place is then held against length and position bounds (the
whole window must lie inside the document) and compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm.words import PLAIN_WORDS, hashed_words, mix, slices
from roadlens.session import stored

SHINGLE = 3
# Characters of benchmark text that are searched for at a time, and so broadcast, at most.
BLOCK_CHARS = 8_000_000
_FLAGS = 1 << 22


def _runs(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the runs of ``size`` words at every position, across texts too."""
    out = np.full(max(len(words) - size + 1, 0), size, np.uint64)
    for k in range(size):
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + words[k : k + len(out)])
    return out


class WindowIndex:
    """The distinct windows of some items, found through one shingle each."""

    def __init__(self, ids: list[str], texts: pa.Array, size: int):
        words = hashed_words(texts, PLAIN_WORDS)
        n = np.diff(words.bounds)
        length = np.minimum(n, size)
        many = np.where(n > 0, n - length + 1, 0)
        item = np.repeat(np.arange(len(ids)), many)
        start = np.arange(len(item)) - np.repeat(np.cumsum(many) - many, many) + words.bounds[:-1][item]
        length = length[item]
        self.words = np.full((len(item), size), 0, np.uint64)
        for k in range(size):
            has = length > k
            self.words[has, k] = words.hashes[start[has] + k]
        # Windows that several items share are kept once.
        rows = np.ascontiguousarray(np.column_stack([length.astype(np.uint64), self.words]))
        _, first, same = np.unique(rows.view(f"V{rows.itemsize * rows.shape[1]}").ravel(), return_index=True, return_inverse=True)
        self.words, self.length = self.words[first], length[first]
        order = np.argsort(same, kind="stable")
        self.items, self.item_bounds, self.ids = item[order], np.searchsorted(same[order], np.arange(len(first) + 1)), np.array([*ids, ""], object)
        self.shingles = np.unique(np.concatenate([np.zeros(0, np.uint64), *(self._shingle(k)[self._has(k)] for k in range(size))]))
        self.sizes = np.unique(np.minimum(self.length, SHINGLE)).tolist()
        self.anchor(np.zeros(len(self.shingles), np.int64))

    def _has(self, k: int) -> np.ndarray:
        return k + np.minimum(self.length, SHINGLE) <= self.length

    def _shingle(self, k: int) -> np.ndarray:
        """Each window's shingle at place ``k``; short windows are one shingle."""
        out = np.zeros(len(self.words), np.uint64)
        for size in range(1, SHINGLE + 1):
            rows = (np.minimum(self.length, SHINGLE) == size) & (k + size <= self.length)
            value = np.full(rows.sum(), size, np.uint64)
            for j in range(size if rows.any() else 0):
                value = mix(value * np.uint64(0x9E3779B97F4A7C15) + self.words[rows, k + j])
            out[rows] = value
        return out

    def anchor(self, counts: np.ndarray) -> None:
        """Choose each window's rarest shingle; ``counts`` belongs to ``shingles``."""
        self.at, self.key = np.zeros(len(self.words), np.int64), np.zeros(len(self.words), np.uint64)
        best = np.full(len(self.words), np.iinfo(np.int64).max)
        for k in range(self.words.shape[1] if len(self.words) else 0):
            found = self._shingle(k)
            count = np.where(self._has(k), counts[np.minimum(np.searchsorted(self.shingles, found), len(counts) - 1)], best)
            better = count < best
            best, self.at, self.key = np.where(better, count, best), np.where(better, k, self.at), np.where(better, found, self.key)
        self.order = np.argsort(self.key, kind="stable")
        self.keys = self.key[self.order]

    @staticmethod
    def _known(found: np.ndarray, flags: np.ndarray) -> np.ndarray:
        return np.flatnonzero(flags[(found & np.uint64(_FLAGS - 1)).astype(np.int64)])

    @staticmethod
    def flags(values: np.ndarray) -> np.ndarray:
        out = np.zeros(_FLAGS, bool)
        out[(values & np.uint64(_FLAGS - 1)).astype(np.int64)] = True
        return out

    def count(self, words: np.ndarray, flags: np.ndarray) -> np.ndarray:
        """How often each of ``shingles`` occurs."""
        total = np.zeros(len(self.shingles), np.int64)
        for size in self.sizes:
            found = _runs(words, size)
            found = found[self._known(found, flags)]
            place = np.minimum(np.searchsorted(self.shingles, found), len(total) - 1)
            total += np.bincount(place[self.shingles[place] == found], minlength=len(total))
        return total

    def search(self, words: np.ndarray, bounds: np.ndarray, flags: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, first word and window of every occurrence."""
        out = [np.zeros((3, 0), np.int64)]
        for size in self.sizes:
            found = _runs(words, size)
            place = self._known(found, flags)
            for part in np.array_split(place, len(place) // 200_000 + 1):
                low, high = (np.searchsorted(self.keys, found[part], side) for side in ("left", "right"))
                many = high - low
                window = self.order[np.arange(many.sum()) + np.repeat(low - np.cumsum(many) + many, many)]
                start = np.repeat(part, many) - self.at[window]
                text = np.searchsorted(bounds, np.repeat(part, many), "right") - 1
                fits = (start >= bounds[text]) & (start + self.length[window] <= bounds[text + 1]) & (np.minimum(self.length[window], SHINGLE) == size)
                start, text, window = start[fits], text[fits], window[fits]
                for k in range(self.words.shape[1]):
                    same = (self.length[window] <= k) | (words[np.minimum(start + k, len(words) - 1)] == self.words[window, k])
                    start, text, window = start[same], text[same], window[same]
                out.append(np.array([text, start - bounds[text], window]))
        return tuple(np.concatenate(out, axis=1))


def _counter(index):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, flags = np.zeros(len(index.value.shingles), np.int64), index.value.flags(index.value.shingles)
        for batch in slices(batches, 0):
            total += index.value.count(hashed_words(batch.column(0), PLAIN_WORDS).hashes, flags)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int64()), pa.array(total[seen], pa.int64())], ["shingle", "n"])

    return run


def _searcher(index, all_rows: bool):
    """Per text: its words, the spans of words inside windows (disjoint) and the items they belong to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, flags = index.value, index.value.flags(index.value.keys)
        for batch in slices(batches, 2):
            words = hashed_words(batch.column(2), PLAIN_WORDS)
            text, start, window = known.search(words.hashes, words.bounds, flags)
            order = np.lexsort([start, text])
            text, start, window = text[order], start[order], window[order]
            at = np.searchsorted(text, np.arange(batch.num_rows + 1))
            spans, items = [], []
            for a, b in zip(at[:-1], at[1:], strict=True):
                own: list = []
                for s, e in zip(start[a:b].tolist(), (start[a:b] + known.length[window[a:b]]).tolist(), strict=True):
                    if own and s <= own[-1]["end"]:
                        own[-1]["end"] = max(e, own[-1]["end"])
                    else:
                        own.append({"start": s, "end": e})
                spans.append(own)
                held = {i for w in set(window[a:b].tolist()) for i in known.items[known.item_bounds[w] : known.item_bounds[w + 1]].tolist()}
                items.append(sorted({known.ids[i] for i in held}))
            span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
            out = pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(np.diff(words.bounds), pa.int64()), pa.array(spans, pa.list_(span)), pa.array(items, pa.list_(pa.string()))],
                ["doc_id", "digest", "n_words", "spans", "item_ids"])
            yield out if all_rows else out.filter(pa.array(np.diff(at) > 0))

    return run


def benchmark_overlap(docs: DataFrame, items: DataFrame, window: int = 13, id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Find benchmark text in documents: doc_id, n_words, n_hit, spans and item_ids of each.

    A word is hit if it lies in an occurrence of a window: ``window`` consecutive words of an
    item, or all words of a shorter one. ``spans`` are the word ranges hit and ``item_ids`` the
    items with an occurring window, as sorted strings. Texts that are null have no words; items
    without words or id are never found. Repeated documents each get a row, repeated items count
    once. Items are searched for in blocks of bounded size, each against all documents.
    """
    spark = docs.sparkSession
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("digest"), F.col(text_col).alias("text"))
    items = items.select(F.col(item_id_col).cast("string").alias("item"), F.col(item_text_col).alias("text")).where("item is not null and text is not null")
    blocks = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS + 1
    found, more = None, []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).toArrow().combine_chunks()
        text = pa.concat_arrays([pa.array([], rows["text"].type), *rows["text"].chunks])
        index = WindowIndex(rows["item"].to_pylist(), text, window)
        if len(index.shingles):
            sent = spark.sparkContext.broadcast(index)
            seen = texts.select("text").mapInArrow(_counter(sent), "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n")).toArrow()
            counts = np.zeros(len(index.shingles), np.int64)
            counts[seen["shingle"].to_numpy()] = seen["n"].to_numpy()
            index.anchor(counts)
        hits = texts.mapInArrow(_searcher(spark.sparkContext.broadcast(index), block == 0), f"doc_id {kind}, digest long, n_words long, spans array<struct<start:long,end:long>>, item_ids array<string>")
        if block == 0:
            found = hits
        else:
            more.append(stored(hits, "overlap"))
    if more:
        rest = more[0]
        for hits in more[1:]:
            rest = rest.unionByName(hits)
        rest = rest.groupBy("doc_id", "digest").agg(F.flatten(F.collect_set("spans")).alias("s"), F.flatten(F.collect_set("item_ids")).alias("i"))
        found = found.join(rest, ["doc_id", "digest"], "left").withColumns({
            "spans": F.concat("spans", F.coalesce("s", F.array())), "item_ids": F.array_sort(F.array_distinct(F.concat("item_ids", F.coalesce("i", F.array()))))})
    places = F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(s.start, s.end - 1))))
    return found.select("doc_id", "n_words", F.size(places).cast("long").alias("n_hit"), "spans", "item_ids")


def contaminated():
    """A document is contaminated if at least one word in twenty is hit."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def contaminated_documents(spark, data_dir: str) -> DataFrame:
    """The overlap of every document with the benchmark items, with a digest of the items found."""
    read = lambda name: spark.read.parquet(f"{data_dir}/{name}.parquet")
    found = benchmark_overlap(read("documents"), read("benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), contaminated().alias("contaminated"))
