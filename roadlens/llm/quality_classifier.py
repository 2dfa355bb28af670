"""Text quality by positive-unlabelled learning.

Known good texts are the positives; everything else is unlabelled, good and bad mixed. With the
share of good texts (the class prior) known, the risk on bad texts follows from the two sets:
the unlabelled texts' risk as negatives less the positives' part in it. That difference can
turn negative only by overfitting, so it is held at zero: the non-negative unbiased risk.

Texts are described by how often one kind of character follows another, which shows markup
remains, lists, shouting and symbol noise in any language, by the share of three-word runs that
repeat an earlier one, and by their length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.llm.training import bounded, fold, logistic
from roadlens.llm.words import PIECE, hashed_words, shingles, text_buffer

# Kinds of bytes: each ASCII punctuation mark is its own kind.
_MARKS = [chr(b) for b in range(33, 127) if not chr(b).isalnum()]
KINDS = 6 + len(_MARKS)
_KIND = bytes(
    0 if b in (9, 11, 12, 13, 32) else 1 if b == 10 else 2 if chr(b).isdigit() and b < 128 else 3 if 65 <= b <= 90 else 4 if 97 <= b <= 122
    else 6 + _MARKS.index(chr(b)) if chr(b) in _MARKS else 5
    for b in range(256))
PAIRS = KINDS * KINDS
# Repetition in tenths, and the number of words as a power of two.
REPEATS, LENGTHS = 11, 16
SIZE = PAIRS + REPEATS + LENGTHS
# Texts of each kind, positive and unlabelled, that a model is fitted on at most.
TRAINING_ROWS = 8000
# Texts with at least this score pass as good.
GOOD = 0.3


def features(column: pa.Array) -> np.ndarray:
    """One row per text; shares of character pairs are given as square roots, and are zero if it is empty."""
    data, bounds = text_buffer(column, _KIND)
    words = hashed_words(column)
    runs, run_bounds = shingles(words.hashes, words.bounds, 3)
    out = np.zeros((len(column), SIZE), np.float32)
    for i, (start, end) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)):
        for at in range(start, end - 1, PIECE):
            part = np.frombuffer(data, np.uint8, min(end, at + PIECE + 1) - at, at).astype(np.int16)
            out[i, :PAIRS] += np.bincount(part[:-1] * KINDS + part[1:], minlength=PAIRS)
        out[i, :PAIRS] /= max(end - start - 1, 1)
        own = runs[run_bounds[i] : run_bounds[i + 1]]
        out[i, PAIRS + (10 * (len(own) - len(np.unique(own))) // max(len(own), 1))] = 1
        out[i, PAIRS + REPEATS + min(int(words.bounds[i + 1] - words.bounds[i]).bit_length(), LENGTHS - 1)] = 1
    return np.sqrt(out, out=out)


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float, decay: float = 1e-5, steps: int = 40, slack: float = 0.02) -> np.ndarray:
    """Weights, the bias last, that minimise the non-negative risk with a logistic loss.

    With that loss the risk is convex, so Newton steps find its minimum. A step is shortened
    until the risk doesn't rise and the part for bad texts stays at zero or above, within the
    ``slack`` that estimates from a few thousand texts need.
    """
    one = lambda x: np.column_stack([x, np.ones(len(x))])
    u, mean = one(unlabelled), one(positive).mean(axis=0)
    p = one(positive)

    def risks(w: np.ndarray) -> tuple[float, float]:
        mixed = np.logaddexp(0, u @ w).mean()
        return mixed - prior * (mean @ w) + decay / 2 * (w @ w), mixed - prior * np.logaddexp(0, p @ w).mean()

    w, risk = np.zeros(p.shape[1]), np.inf
    for _ in range(steps):
        q = logistic(u @ w)
        slope = q @ u / len(u) - prior * mean + decay * w
        curve = (u * (q * (1 - q))[:, None]).T @ u / len(u) + decay * np.eye(len(w))
        step, size = np.linalg.solve(curve, slope), 1.0
        while size > 1e-4 and ((new := risks(w - size * step))[0] > risk or new[1] < -slack):
            size /= 2
        if size <= 1e-4 or risk - new[0] < 1e-7:
            break
        w, risk = w - size * step, new[0]
    return w


def train(labelled: DataFrame, texts: DataFrame, prior: float | None = None, most: int = TRAINING_ROWS) -> np.ndarray | None:
    """Fit a model; ``labelled`` has doc_id and label (1 good), ``texts`` doc_id and text.

    Without a given ``prior`` it is the share of good texts among the labelled ones; apart from
    that, labels of bad texts aren't used. Returns None if there are no good texts.
    """
    if prior is None:
        prior = labelled.agg(F.avg("label")).first()[0] or 0.0
    good = bounded(labelled.where("label = 1").select("doc_id"), most, F.col("doc_id")).withColumn("good", F.lit(True))
    mixed = bounded(texts.select("doc_id"), most, F.col("doc_id")).select("doc_id", F.lit(False).alias("good"))
    chosen = good.unionByName(mixed)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = features(batch.column(1)).astype(np.float16)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([x.tobytes() for x in found], pa.binary())], ["good", "features"])

    rows = texts.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("good", "text").mapInArrow(run, "good boolean, features binary").toArrow()
    is_good = rows["good"].to_numpy()
    if not is_good.any() or is_good.all():
        return None
    x = np.frombuffer(b"".join(rows["features"].to_pylist()), np.float16).reshape(len(is_good), -1)
    used = np.flatnonzero(x.any(axis=0))
    x = x[:, used].astype(np.float32)
    w = fit(x[is_good], x[~is_good], prior)
    out = np.zeros(SIZE + 1)
    out[used], out[-1] = w[:-1], w[-1]
    return out


def quality_score(text: Column, model: np.ndarray | None) -> Column:
    """The probability that a text is good.

    Null and empty texts get the score of a text without any character pair. Without a model
    every score is 0.5.
    """
    weights = np.zeros(SIZE + 1) if model is None else model

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = [features(texts[i : i + 1000]) @ weights[:-1] + weights[-1] for i in range(0, len(texts), 1000)]
        return pa.array(logistic(np.concatenate([*parts, []])))

    return score(text)


def labelled_model(spark, data_dir: str) -> tuple[np.ndarray | None, Column]:
    """A model from the labels of four folds in five, and which documents are in the fifth."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    held_out = fold(F.col("doc_id"), 5) == 0
    return train(labels.where(~held_out), docs.where(~held_out)), held_out


def document_quality(spark, data_dir: str) -> DataFrame:
    """Quality of every document; the fold that the model hasn't seen is marked as held out."""
    model, held_out = labelled_model(spark, data_dir)
    scores = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", held_out.alias("held_out"), quality_score(F.col("text"), model).alias("score"))
    return scores.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))
