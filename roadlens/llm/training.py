"""Steps that the trained classifiers share: labelled samples and a gradient optimiser."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STEPS = 1_000_000


def fold(id_column: Column, folds: int) -> Column:
    """A document's fold, from its id alone."""
    return F.crc32(id_column.cast("string").cast("binary")) % folds


def chosen_share(id_column: Column, share: Column) -> Column:
    """Whether a row is in a sample of about ``share`` of all rows, from a hash of its id."""
    return F.pmod(F.xxhash64(F.lit("sample"), id_column), F.lit(1 << 40)) < share * F.lit(float(1 << 40))


def bounded(rows: DataFrame, most: int, id_column: Column) -> DataFrame:
    """All rows if there are at most ``most``, else about that many, chosen by a hash of their id."""
    share = int(_STEPS * min(1.0, most / max(rows.count(), 1)))
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), id_column), F.lit(_STEPS)) <= share)


def adam(gradient: Callable[[np.ndarray], np.ndarray], weights: np.ndarray, steps: int, rate: float) -> np.ndarray:
    """Minimise by Adam with a step size that falls to zero."""
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for t in range(1, steps + 1):
        g = gradient(weights)
        mean, square = 0.9 * mean + 0.1 * g, 0.99 * square + 0.01 * g * g
        step = rate * (1 - (t - 1) / steps)
        weights = weights - step * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.99**t)) + 1e-8)
    return weights


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))
