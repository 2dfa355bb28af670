import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
VOCABULARY = [f"word{i}" for i in range(400)]


def prose(rng, n):
    return " ".join(rng.choice(VOCABULARY) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A data folder of made-up texts: junk, boilerplate, copies, benchmark text, odd rows and one row twice."""
    rng, path = random.Random(9), str(tmp_path_factory.mktemp("corpus"))
    item = prose(rng, 30)
    texts = {i: prose(rng, 60) for i in range(100)} | {i: " ".join("#$%&"[rng.randrange(4)] * 9 for _ in range(40)) for i in range(100, 160)}
    texts |= {i: f"{texts[i]}\nAll rights reserved, see the notice" for i in range(12)}
    words = texts[50].split()
    texts |= {200: f"{texts[40]} end", 201: " ".join([*words[:20], "new", *words[21:40], "new", *words[41:]]), 202: f"{prose(rng, 20)} {item}", 203: None, 204: ""}
    rows = [(i, t, "en", f"site{i % 12}", len(t or "")) for i, t in texts.items()]
    docs = spark.createDataFrame([*rows, rows[60]], SCHEMA)
    docs.write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(i < 100), 0) for i in range(160)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([("a", item), ("b", None)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


@pytest.fixture(scope="module")
def docs(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet")


def ids(df):
    return sorted(r.doc_id for r in df.select("doc_id").collect())


def dropped(before, after):
    return set(ids(before)) - set(ids(after))


def test_bad_texts_go(spark, docs, folder):
    assert dropped(docs, corpus_pipeline.good_quality(spark, docs, folder)) - {203, 204} == set(range(100, 160))


def test_boilerplate_goes_and_lengths_follow(spark, docs, folder):
    got = corpus_pipeline.unshared_lines(spark, docs, folder)
    assert ids(got) == ids(docs)
    assert all("rights" not in (r.text or "") and r.n_chars == (None if r.text is None else len(r.text)) for r in got.collect())


def test_one_text_of_each_group_stays(spark, docs, folder):
    got = corpus_pipeline.one_of_each(spark, docs.where("doc_id < 100 or doc_id >= 200"), folder)
    assert ids(got) == [*range(100), *range(202, 205)] or ids(got) == [*range(100), 201, 202, 203, 204]
    assert set(got.columns) == set(docs.columns)


def test_benchmark_text_goes(spark, docs, folder):
    assert dropped(docs, corpus_pipeline.clean_of_benchmark(spark, docs, folder)) == {202}


def test_all_stages_run_on_full_and_empty_tables(spark, docs, folder):
    assert corpus_pipeline.run(spark, folder).count() > 0
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0
