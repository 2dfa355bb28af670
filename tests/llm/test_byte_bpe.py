import os

import pytest
import tiktoken

from roadlens.llm import byte_bpe

ODD = [None, "", " ", "   ", "a", "it's  they'LL we'll", " \n\n x\t\ty  ", "\x85 é\x1fÉ  | $5 €²½", "数字 123,456 и 🙂🙂 é", "no" * 3000, "!?" * 2000, "\0\0 a", "same words same words"]


@pytest.fixture(scope="module")
def ranks():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def docs_of(spark, texts):
    """Every text twice under its id and once without one, beside a column named like a result."""
    rows = [(i, t, 1) for i, t in enumerate(texts) for _ in range(2)] + [(None, t, 2) for t in texts]
    return spark.createDataFrame(rows, "doc_id long, text string, tokens int").repartition(3)


def test_ids_equal_those_of_the_tokenizer_and_decode_to_the_text(spark, ranks):
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    found = byte_bpe.decode(byte_bpe.encode(docs_of(spark, ODD), ranks), ranks).collect()
    assert len(found) == 3 * len(ODD)
    want = [(plain.encode_ordinary(t or ""), (t or "").encode()) for t in ODD]
    assert all((r.tokens, bytes(r.decoded)) == want[r.doc_id] for r in found if r.doc_id is not None)
    assert sorted((r.tokens, bytes(r.decoded)) for r in found if r.doc_id is None) == sorted(want)


def test_long_texts_fill_slices_of_their_own(spark, ranks):
    texts = [" ".join(f"w{i * k % 1000}" for i in range(9000 * k)) for k in (1, 50, 2)]
    found = byte_bpe.decode(byte_bpe.encode(docs_of(spark, texts), ranks), ranks)
    assert {(r.doc_id, bytes(r.decoded).decode()) for r in found.where("doc_id is not null").collect()} == set(enumerate(texts))


def test_empty_table_and_null_ids(spark, ranks):
    assert byte_bpe.encode(docs_of(spark, []), ranks).count() == 0
    nulls = spark.createDataFrame([(1, None), (2, [220])], "doc_id int, tokens array<int>")
    assert [(r.doc_id, bytes(r.decoded)) for r in byte_bpe.decode(nulls, ranks).collect()] == [(1, b""), (2, b" ")]
