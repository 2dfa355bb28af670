"""Language identification with a string kernel.

Two texts are as similar as the share of character n-grams, of one to four bytes, that both
contain: a blended spectrum kernel on presence. Its values against a few landmark texts, turned
by the Nyström method into coordinates, stand for the kernel's feature space, where one ridge
regression per language separates it from the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm.training import chosen_share, fold
from roadlens.llm.words import PIECE, byte_table, text_buffer

LONGEST = 4
_BITS = 14
LANDMARKS = 128
# Texts of known language that a model is fitted on at most, unless so many languages need more.
TRAINING_ROWS = 3000
# Texts that each language gives at least, if it has them.
LEAST_ROWS = 50
_LETTERS = byte_table(lambda b: b > 127 or chr(b).isalpha())


def grams(column: pa.Array) -> np.ndarray:
    """Which n-grams each text contains, as rows of unit length."""
    data, bounds = text_buffer(column, _LETTERS)
    out = np.zeros((len(column), 1 << _BITS), np.float32)
    for row, start, end in zip(out, bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        for at in range(start, end, PIECE):
            part = np.frombuffer(data, np.uint8, min(end, at + PIECE + LONGEST - 1) - at, at).astype(np.uint32)
            value = np.zeros(len(part), np.uint32)
            for n in range(1, min(LONGEST, len(part)) + 1):
                value = value[: len(part) - n + 1] * np.uint32(256) + part[n - 1 :]
                row[((value + np.uint32(n)) * np.uint32(2654435761)) >> np.uint32(32 - _BITS)] = 1
        row /= np.sqrt(max(row.sum(), 1))
    return out


class Model(NamedTuple):
    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray  # from kernel values and a constant to one value per language


def _unit_rows(packed: np.ndarray) -> np.ndarray:
    found = np.unpackbits(packed, axis=1).astype(np.float32)
    return found / np.sqrt(found.sum(axis=1, keepdims=True))


def fit(packed: np.ndarray, languages: list[str], landmarks: int = LANDMARKS, ridge: float = 1e-3) -> Model:
    """Nyström coordinates from landmark texts of every language in turn, then ridge regression on them.

    ``packed`` has the n-grams of each text as bits. All texts count alike: weighted by how common
    their language is, those of a rare one would be lost to the ridge.
    """
    names, kind = np.unique(languages, return_inverse=True)
    order = np.argsort(kind, kind="stable")
    turn = np.empty(len(kind), np.int64)  # each text's place among those of its language
    turn[order] = np.arange(len(kind)) - np.searchsorted(kind[order], kind[order])
    marks = _unit_rows(packed[np.argsort(turn, kind="stable")[: max(landmarks, len(names))]])
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    kept = values > 1e-6 * values.max()
    to_space = vectors[:, kept] / np.sqrt(values[kept])
    near = np.vstack([_unit_rows(packed[at : at + 500]) @ marks.T for at in range(0, len(packed), 500)])
    x = np.column_stack([near @ to_space, np.ones(len(near))])
    y = (kind[:, None] == np.arange(len(names))).astype(float)
    solved = np.linalg.solve(x.T @ x + ridge * len(x) * np.eye(x.shape[1]), x.T @ y)
    return Model(names.tolist(), marks, np.vstack([to_space @ solved[:-1], solved[-1:]]).astype(np.float32))


def rows_each(sizes: list[int], most: int) -> float:
    """How many rows each group may give so that all together give about ``most``; small ones give all."""
    left = most
    for i, n in enumerate(sorted(sizes)):
        each = left / (len(sizes) - i)
        if n > each:
            return each
        left -= n
    return max(sizes, default=0)


def train(texts: DataFrame, most: int = TRAINING_ROWS) -> Model | None:
    """Fit a model on doc_id, text and lang; rows without a text or language are left out.

    Each language is sampled apart, so that a rare one is learned in a table of any size.
    """
    known = texts.where("lang is not null and text rlike '\\\\p{L}'")
    sizes = {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return None
    each = max(rows_each(list(sizes.values()), most), LEAST_ROWS)
    share = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, each / n))))
    chosen = known.where(chosen_share(F.col("doc_id"), F.element_at(share, F.col("lang"))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                found = grams(batch.column(1).slice(at, 500)) > 0
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, 500), pa.array([np.packbits(x).tobytes() for x in found], pa.binary())], ["lang", "grams"])

    rows = chosen.orderBy(F.xxhash64("doc_id")).select("lang", F.lower("text").alias("text")).mapInArrow(run, "lang string, grams binary").toArrow()
    if not len(rows):
        return None
    packed = np.frombuffer(b"".join(rows["grams"].to_pylist()), np.uint8).reshape(len(rows), -1)
    return fit(packed, rows["lang"].to_pylist())


def identify_language(docs: DataFrame, model: Model | None) -> DataFrame:
    """Per document: doc_id, lang_pred and score, from doc_id and text.

    Texts that are null or have no letter are ``und`` with score 0, and so are all texts without
    a model. Ties go to the first language by name.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 250):
                batch, model = whole.slice(at, 250), sent.value
                score, names = np.zeros(batch.num_rows), ["und"] * batch.num_rows
                if model is not None:
                    value = grams(batch.column(1)) @ model.landmarks.T @ model.weights[:-1] + model.weights[-1]
                    has = batch.column(2).to_numpy(zero_copy_only=False).astype(bool)
                    score = np.where(has, np.clip(value.max(axis=1), 0, 1), 0).astype(float)
                    names = [model.languages[k] if h else "und" for k, h in zip(value.argmax(axis=1).tolist(), has, strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(score, pa.float64())], ["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return docs.select("doc_id", F.lower("text").alias("text"), has_letter.alias("has_letter")).mapInArrow(run, f"doc_id {kind}, lang_pred string, score double")


def document_languages(spark, data_dir: str) -> DataFrame:
    """Language of every document, learned from three folds in four; the fourth is held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = fold(F.col("doc_id"), 4) == 2
    found = identify_language(docs, train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
