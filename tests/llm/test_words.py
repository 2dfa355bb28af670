import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from roadlens.llm import words

TEXTS = st.lists(st.none() | st.text("aB 9_é\n\t\x0b\x1f\x85-", max_size=40), max_size=12)


@pytest.mark.parametrize("piece", [3, 1 << 20])
@pytest.mark.parametrize("table,pattern", [(words.SPACED_WORDS, r"[^\x20\x09-\x0D]+"), (words.PLAIN_WORDS, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")])
@given(texts=TEXTS)
def test_words_equal_a_regular_expression(piece, table, pattern, texts):
    words.PIECE, old = piece, words.PIECE
    try:
        hashes, bounds, starts, heads = words.hashed_words(pa.array([None, *texts], pa.string())[1:], table, heads=(2, 99))
    finally:
        words.PIECE = old
    want = [re.findall(pattern, re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) for t in texts]
    assert np.diff(bounds).tolist() == [len(w) for w in want]
    assert (heads[1] == hashes).all() and len(starts) == len(hashes)
    heads_of = {}
    for w, h in zip((w for ws in want for w in ws), heads[0].tolist(), strict=True):
        assert heads_of.setdefault(w.encode()[:2], h) == h
    seen = {}
    for w, h in zip((w for ws in want for w in ws), hashes.tolist(), strict=True):
        assert seen.setdefault(w, h) == h
    assert len(set(seen.values())) == len(seen)
