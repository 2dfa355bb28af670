"""Near-duplicate documents: MinHash signatures joined by a multi-index Hamming search.

A document is its set of word shingles. Its signature holds ``CHUNKS * CHUNK`` MinHash values
of 16 bits; two sets of similarity s differ in a share 1 - s of them on average. The signature
is cut into chunks. By the pigeonhole principle, two signatures that differ in fewer than
``CHUNKS * (ERRORS + 1)`` places have a chunk with at most ``ERRORS`` differences, so entering
each chunk once for every choice of ``ERRORS`` places left out makes them meet on an equal key.
For a similarity of 0.8 a pair is missed with a probability of about 0.0002.

Documents that meet are never paired off. Each one is linked to the smallest document on its
key, the links' components are small clusters, and inside a cluster the overlap of full sets
is counted through an inverted index, in blocks of bounded size when a cluster is large.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm.tables import small_side
from roadlens.llm.words import SPACED_WORDS, hashed_words, mix, shingles, slices
from roadlens.operators.components import components
from roadlens.session import stored

CHUNKS, CHUNK, ERRORS = 8, 6, 1
# Shingles compared in one task at a time.
BLOCK_SHINGLES = 400_000
_LEFT_OUT = [c for c in combinations(range(CHUNK), ERRORS)]
_FACTORS = mix(np.arange(1, CHUNKS * CHUNK + 1, dtype=np.uint64)) | np.uint64(1)


def _sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Each text's sorted distinct shingle hashes."""
    words = hashed_words(column, SPACED_WORDS)
    found, bounds = shingles(words.hashes, words.bounds, size)
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        yield np.unique(found[a:b])


def _sketch(size: int):
    """Per document: set size, a 128-bit digest of the set, and the keys of its signature."""

    def keys(values: np.ndarray) -> np.ndarray:
        # Minima of large sets begin with zeros, so they are scrambled before they are cut.
        low = (mix(np.array([(values * f).min() for f in _FACTORS])) >> np.uint64(48)).reshape(CHUNKS, CHUNK)
        out = []
        for i, left in enumerate(_LEFT_OUT):
            key = np.arange(CHUNKS, dtype=np.uint64) * np.uint64(len(_LEFT_OUT)) + np.uint64(i)
            for k in set(range(CHUNK)) - set(left):
                key = mix(key * np.uint64(65537) + low[:, k])
            out.append(key)
        return np.concatenate(out).view(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            n, one, two, found = [], [], [], []
            for s in _sets(batch.column(1), size):
                n.append(len(s))
                one.append(int(s.sum(dtype=np.uint64).view(np.int64)))
                two.append(int(mix(s).sum(dtype=np.uint64).view(np.int64)))
                found.append(keys(s) if len(s) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(one, pa.int64()), pa.array(two, pa.int64()), pa.array(found, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "one", "two", "keys"])

    return run


def _full_sets(size: int):
    """Replace the text by the bytes of its shingle set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([s.tobytes() for s in _sets(batch.column(1), size)], pa.binary())], ["doc_id", "shingles"])

    return run


def _merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the groups of linked positions under their smallest label."""
    while True:
        x, y = label[a], label[b]
        if (x == y).all():
            return label
        low = np.minimum(x, y)
        np.minimum.at(label, x, low)
        np.minimum.at(label, y, low)
        while (label != label[label]).any():
            label = label[label]


def linked_groups(sets: list[np.ndarray], cluster: np.ndarray, percent: int) -> np.ndarray:
    """For each set, the smallest position that it reaches over links within its cluster.

    Sets are linked if their intersection is at least ``percent`` % of their union. Overlaps
    are counted through an inverted index, a bounded number of index entries at a time.
    """
    n = np.array([len(s) for s in sets], np.int64)
    label, owner = np.arange(len(sets)), np.repeat(np.arange(len(sets)), n)
    token = np.concatenate([np.zeros(0, np.uint64), *sets]) ^ np.repeat(mix(cluster.astype(np.int64).view(np.uint64)), n)
    _, token, df = np.unique(token, return_inverse=True, return_counts=True)
    shared = df[token] > 1
    owner, token = owner[shared], token[shared]
    index, first = owner[np.argsort(token, kind="stable")], np.concatenate([[0], np.cumsum(np.where(df > 1, df, 0))])
    work = np.cumsum(df[token])
    at = 0
    while at < len(token):
        # Whole sets only, so that their overlaps are complete: up to 4 million entries, or one set.
        end = np.searchsorted(work, (work[at - 1] if at else 0) + 4_000_000, "right")
        last = owner[min(end, len(token) - 1)]
        end = len(token) if end >= len(token) else int(np.searchsorted(owner, last))
        if end <= at:
            end = int(np.searchsorted(owner, owner[at], "right"))
        t, q = token[at:end], owner[at:end]
        many = df[t]
        entry = np.arange(many.sum()) + np.repeat(first[t] - np.cumsum(many) + many, many)
        a, b = np.repeat(q, many), index[entry]
        later = b > a
        pair = (a[later] - q[0]) * len(sets) + b[later]
        cells = (int(q[-1]) - int(q[0]) + 1) * len(sets)
        if cells <= 4 * len(pair) + 1000:
            overlap = np.bincount(pair, minlength=1)
            pair = np.flatnonzero(overlap)
            overlap = overlap[pair]
        else:
            pair, overlap = np.unique(pair, return_counts=True)
        a, b = pair // len(sets) + q[0], pair % len(sets)
        near = 100 * overlap >= percent * (n[a] + n[b] - overlap)
        label = _merge(label, a[near], b[near])
        at = end
    return label


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a similarity of at least ``percent`` %.

    Returns one row per document id: doc_id, n_shingles (size of its set), component_id (the
    smallest id that it reaches over such links, itself included) and kept (whether it is that
    document). Ids are integers. Texts that are null or hold no words have an empty set and are
    linked with nothing; rows with a null id are left out; repeated rows of an id give one row
    each. Other columns are not read.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).where("doc_id is not null")
    sketches = stored(docs.mapInArrow(_sketch(shingle), "doc_id long, n_shingles long, one long, two long, keys array<long>"), "sketches")
    same = ["n_shingles", "one", "two"]
    copies = sketches.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))

    # One document stands for all with the same set.
    repeated = stored(copies.where("copies > 1").drop("copies"), "copies")
    named = sketches.join(small_side(repeated), same, "left")
    entered = named.where("n_shingles > 0 and coalesce(first, doc_id) = doc_id").select("doc_id", F.explode("keys").alias("key"))
    met = entered.groupBy("key").agg(F.min("doc_id").alias("b"), F.max("doc_id").alias("top")).where("b < top").select("key", "b")
    met = stored(met, "keys")
    clusters = components(entered.join(small_side(met), "key").select(F.col("doc_id").alias("a"), "b").where("a <> b"), "clusters")

    sized = clusters.join(sketches.select("doc_id", "n_shingles"), clusters.node == F.col("doc_id")).groupBy("doc_id").agg(
        F.min("component").alias("cluster"), F.max("n_shingles").alias("n"))
    sized = stored(sized, "members")
    blocks = sized.groupBy("cluster").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).alias("blocks"))
    bins = int(sized.agg(F.sum("n")).first()[0] or 0) // BLOCK_SHINGLES * 4 + 48
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    members = sized.join(blocks, "cluster").withColumn("block", block).withColumn("other", other).select(
        "doc_id", "cluster",
        F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("cluster"), F.lit(bins))).otherwise(F.col("cluster")).alias("task"),
        F.when(F.col("blocks") == 1, -1).otherwise(F.least("block", "other")).alias("x"),
        F.when(F.col("blocks") == 1, -1).otherwise(F.greatest("block", "other")).alias("y"))
    members = stored(members, "blocks")
    texts = docs.join(small_side(sized.select("doc_id")), "doc_id", "left_semi")
    texts = stored(texts.mapInArrow(_full_sets(shingle), "doc_id long, shingles binary"), "sets").dropDuplicates(["doc_id"])

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("doc_id")
        ids = rows["doc_id"].to_numpy()
        group = linked_groups([np.frombuffer(s, np.uint64) for s in rows["shingles"]], rows["cluster"].to_numpy(), percent)
        return pd.DataFrame({"a": ids, "b": ids[group]})[ids != ids[group]]

    links = texts.join(members, "doc_id").groupBy("task", "x", "y").applyInPandas(compare, "a long, b long")
    near = stored(components(links, "links"), "components")
    first = F.coalesce("first", "doc_id")
    out = named.select("doc_id", "n_shingles", first.alias("node")).join(small_side(near), "node", "left")
    # A document's group may reach a smaller id through its copies: components hold the smallest copy of each set.
    return out.select("doc_id", "n_shingles", F.coalesce("component", "node").alias("component_id"),
                      (F.col("doc_id") == F.coalesce("component", "node")).alias("kept"))


def near_duplicate_documents(spark, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, on two-word shingles."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), shingle=2)
