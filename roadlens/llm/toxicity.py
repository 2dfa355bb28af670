"""Toxic documents and sentences by multiple-instance learning.

Labels belong to documents, but toxicity to sentences. Each sentence gets a probability from its
words, and a document is toxic if at least one sentence is: the noisy-or of their probabilities.
Training that on document labels moves the blame to the sentences that set toxic documents
apart, so the model also locates them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.llm.training import adam, bounded, fold, logistic
from roadlens.llm.words import PLAIN_WORDS, hashed_words, slices, text_buffer
from roadlens.session import stored

# A word is described by itself and by its first bytes, which it shares with its inflections.
HEADS = (4, 5, 6, 7)
_BITS = 20
# Toxic documents, and as many others, that a model is fitted on at most, and the bytes of text in each kind.
TRAINING_ROWS, TRAINING_BYTES = 2000, 16 << 20
_ENDS = bytes(46 if chr(b) in ".!?\n" else 32 for b in range(256))


class Sentences(NamedTuple):
    features: np.ndarray  # one row per word
    sentence: np.ndarray  # of each word, counted over the whole batch
    text: np.ndarray  # of each sentence


def sentences(column: pa.Array) -> Sentences:
    """Cut texts into sentences, which end at a full stop, exclamation or question mark or line feed."""
    words = hashed_words(column, PLAIN_WORDS, HEADS)
    found = np.concatenate([words.hashes[None], words.heads]) + np.arange(len(HEADS) + 1, dtype=np.uint64)[:, None] * np.uint64(0x9E3779B97F4A7C15)
    data, _ = text_buffer(column, _ENDS)
    ends = np.flatnonzero(np.frombuffer(data, np.uint8) == 46)
    text = np.repeat(np.arange(len(column)), np.diff(words.bounds))
    place = np.searchsorted(ends, words.starts) + text  # a new text starts a new sentence
    new = np.diff(place, prepend=-1) > 0
    return Sentences((found >> np.uint64(64 - _BITS)).astype(np.int32).T, np.cumsum(new) - 1, text[new])


def _sums(values: np.ndarray, groups: np.ndarray, n: int) -> np.ndarray:
    return np.bincount(groups, values, minlength=n)


def sentence_scores(found: Sentences, weights: np.ndarray) -> np.ndarray:
    """Log-odds of each sentence; the last weight is the bias."""
    return _sums(weights[found.features].sum(axis=1), found.sentence, len(found.text)) + weights[-1]


def noisy_or(log_odds: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
    """Probability that at least one of a text's sentences is toxic."""
    return -np.expm1(-_sums(np.logaddexp(0, log_odds), text, n))


def fit(found: Sentences, toxic: np.ndarray, share: np.ndarray, steps: int = 120, rate: float = 0.15, decay: float = 2e-4) -> np.ndarray:
    """Weights that make the noisy-or of sentence scores agree with the documents' labels.

    ``share`` is how much each document counts; the shares sum up to 1. Features of fewer than
    three words can't be told from chance and get no weight.
    """
    count = np.bincount(found.features.ravel(), minlength=1 << _BITS)
    used = np.flatnonzero(count >= 3)
    place = np.full(1 << _BITS, len(used))
    place[used] = np.arange(len(used))
    features, n = place[found.features].astype(np.int32), len(toxic)

    def gradient(w: np.ndarray) -> np.ndarray:
        known = np.append(w[:-1], 0.0)  # features without a weight share the last place
        z = _sums(known[features].sum(axis=1), found.sentence, len(found.text)) + w[-1]
        load = np.maximum(_sums(np.logaddexp(0, z), found.text, n), 1e-9)
        slope = (share * np.where(toxic, -1 / np.expm1(np.minimum(load, 50)), 1.0))[found.text] * logistic(z)
        word = slope[found.sentence]
        g = sum(_sums(word, features[:, k], len(used) + 1) for k in range(features.shape[1]))
        g[-1] = slope.sum()
        return g + decay * np.sign(w) * (np.arange(len(used) + 1) < len(used))

    w = adam(gradient, np.append(np.zeros(len(used)), -5.0), steps, rate)
    out = np.zeros((1 << _BITS) + 1)
    out[used], out[-1] = w[:-1], w[-1]
    return out


def train(labelled: DataFrame, texts: DataFrame, most: int = TRAINING_ROWS) -> np.ndarray | None:
    """Fit a model; ``labelled`` has doc_id and label (1 toxic), ``texts`` doc_id and text.

    Both kinds are sampled apart and then count as much as they do among all labels. Each sample
    holds at most about ``most`` texts and TRAINING_BYTES of text; longer texts aren't learned
    from. Returns None unless both kinds occur. Repeated rows count as often as they occur.
    """
    kinds = [labelled.where(f"label = {k}") for k in (0, 1)]
    sizes = texts.select("doc_id", F.octet_length("text").alias("bytes"))
    chosen = kinds[0].select("doc_id", "label").limit(0)
    for kind in kinds:
        few = stored(sizes.join(F.broadcast(bounded(kind, most, F.col("doc_id"))), "doc_id").select("doc_id", "label", F.coalesce("bytes", F.lit(0)).alias("bytes")), "sample")
        # The sample is small, so that one task can add up its sizes.
        sofar = F.sum("bytes").over(Window.orderBy(F.xxhash64("doc_id"), "doc_id").rowsBetween(Window.unboundedPreceding, 0))
        chosen = chosen.unionByName(few.where(F.col("bytes") <= TRAINING_BYTES // 8).withColumn("sofar", sofar).where(F.col("sofar") <= TRAINING_BYTES).select("doc_id", "label").distinct())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            found = sentences(batch.column(1))
            at = np.searchsorted(found.text[found.sentence], np.arange(batch.num_rows + 1)) if len(found.text) else np.zeros(batch.num_rows + 1, int)
            rows = [(found.features[a:b].tobytes(), found.sentence[a:b].astype(np.int32).tobytes()) for a, b in zip(at[:-1], at[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array([r[i] for r in rows], pa.binary()) for i in (0, 1))], ["label", "features", "sentence"])

    rows = texts.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("label", "text").mapInArrow(run, "label int, features binary, sentence binary").toArrow()
    toxic = rows["label"].to_numpy() == 1
    if not toxic.any() or toxic.all():
        return None
    sizes = np.array([len(s) // 4 for s in rows["sentence"].to_pylist()])
    text = np.repeat(np.arange(len(sizes)), sizes)
    features = np.frombuffer(b"".join(rows["features"].to_pylist()), np.int32).reshape(-1, len(HEADS) + 1)
    place = np.frombuffer(b"".join(rows["sentence"].to_pylist()), np.int32)
    new = (np.diff(place, prepend=-1) != 0) | (np.diff(text, prepend=-1) != 0)
    clean, bad = (kind.count() for kind in kinds)
    share = np.where(toxic, bad / toxic.sum(), clean / (~toxic).sum()) / (bad + clean)
    return fit(Sentences(features, np.cumsum(new) - 1, text[new]), toxic, share)


def score_toxicity(docs: DataFrame, model: np.ndarray | None) -> DataFrame:
    """Per document: doc_id, its score and the sentences behind it.

    ``sentences`` lists the numbers, from 0, of the sentences with a probability of at least a
    half. Texts without words, null ones too, score 0. Without a model every score is 0.
    """
    sent = docs.sparkSession.sparkContext.broadcast(None if model is None else model.astype(np.float32))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            score, bad = np.zeros(batch.num_rows), [[] for _ in range(batch.num_rows)]
            if sent.value is not None:
                found = sentences(batch.column(1))
                z = sentence_scores(found, sent.value)
                score = np.clip(noisy_or(z, found.text, batch.num_rows), 0, 1)
                first = np.searchsorted(found.text, np.arange(batch.num_rows))
                for i in np.flatnonzero(z >= 0).tolist():
                    bad[found.text[i]].append(i - int(first[found.text[i]]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score, pa.float64()), pa.array(bad, pa.list_(pa.int32()))], ["doc_id", "score", "sentences"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double, sentences array<int>")


def document_toxicity(spark, data_dir: str) -> DataFrame:
    """Toxicity of every document, from the labels of two folds in three; the third is held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", F.col("toxic").cast("int").alias("label"))
    held_out = fold(F.col("doc_id"), 3) == 1
    scores = score_toxicity(docs, train(labels.where(~held_out), docs.where(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "sentences")
