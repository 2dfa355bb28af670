import random

import numpy as np

from roadlens.llm import periodic_runs as pr


def brute_force(words):
    """Every period tried at every place."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(12, 2 * q):
                found.setdefault((i, j + q - i), q)
            i = max(j, i + 1)
    return sorted((start, q, length) for (start, length), q in found.items())


def repetitive(rng, size):
    words = []
    while len(words) < size:
        part = [f"w{rng.randrange(rng.choice([1, 2, 3, 9]))}" for _ in range(rng.choice([1, 2, 3, 5, 8, 17, 30]))]
        words += (part * rng.choice([1, 1, 2, 3, 5, 9]))[: rng.choice([7, 30, 100])]
    return words


def test_runs_and_collapsed_texts_equal_brute_force(spark):
    rng = random.Random(4)
    texts = [None, "", " \t", "one", "a " * 11, "a " * 12, "A a " * 20, "\x85 " * 30, "x y z " * 4000]
    texts += [rng.choice([" ", "\n"]).join(repetitive(rng, rng.choice([5, 60, 300]))) for _ in range(150)]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, texts[5], "x"), (8, texts[8], "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3)
    got = pr.periodic_runs(docs).collect()
    assert len(got) == len(rows)
    for r in got:
        text = texts[5 if r.doc_id is None else r.doc_id]
        words = (text or "").encode().split()
        want = [(0, 3, 12000)] if r.doc_id == 8 else brute_force(words)
        again = {i for start, q, length in want for i in range(start + q, start + length)}
        assert [(x.start, x.period, x.length) for x in r.runs] == want and r.n_words == len(words)
        assert r.collapsed.encode() == b" ".join(w for i, w in enumerate(words) if i not in again)
    assert pr.periodic_runs(docs.limit(0)).count() == 0


def test_wavelet_tree_counts_and_selects():
    rng = np.random.default_rng(1)
    values = rng.permutation(100)
    tree = pr.WaveletTree(values)
    low = rng.integers(0, 99, 500)
    high = rng.integers(low + 1, 101)
    than, k = rng.integers(0, 101, 500), rng.integers(0, high - low)
    assert tree.smaller(low, high, than).tolist() == [int((values[a:b] < x).sum()) for a, b, x in zip(low, high, than, strict=True)]
    assert tree.smallest(low, high, k).tolist() == [sorted(values[a:b])[i] for a, b, i in zip(low, high, k, strict=True)]
