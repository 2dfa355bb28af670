import random

import pytest
from pyspark.sql import functions as F

from roadlens.llm import language, quality_classifier, toxicity
from roadlens.llm.training import fold


def words(rng, parts, n):
    return " ".join("".join(rng.choice(parts) for _ in range(rng.choice([2, 3]))) for _ in range(n))


# Invented languages and an invented insult; odd rows have no use for a model.
PARTS = {"aa": ["ka", "lo", "mi", "ten"], "bb": ["scha", "ü", "ver", "ung"], "cc": ["ei", "ou", "qua", "é"]}
ODD = [(9000, None, None, None, None), (9001, "", "aa", 1, 0), (9002, "12 ?!\n", None, 0, None), (9003, "ü" * 200_000, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(4)
    rows = []
    for i in range(900):
        lang = rng.choice(list(PARTS))
        sentences = [words(rng, PARTS[lang], 9) for _ in range(rng.choice([1, 5, 20]))]
        toxic, good = int(rng.random() < 0.3), int(rng.random() < 0.8)
        if toxic:
            sentences[rng.randrange(len(sentences))] += " blorg" + rng.choice(["", "en", "ish", "s"])
        text = ". ".join(sentences)
        rows.append((i, text if good else text.replace(" ", " $$ "), lang, good, toxic))
    return spark.createDataFrame(rows + ODD, "doc_id long, text string, lang string, good int, toxic int").repartition(4).cache()


def accuracy(found, docs, column, truth):
    held = found.join(docs.where("doc_id < 9000"), "doc_id").where(fold(F.col("doc_id"), 3) == 0)
    return held.agg(F.avg((F.col(column) == F.col(truth)).cast("int"))).first()[0]


def test_quality_of_held_out_texts(docs):
    seen = docs.where(fold(F.col("doc_id"), 3) > 0)
    model = quality_classifier.train(seen.select("doc_id", F.col("good").alias("label")).where("label is not null"), seen)
    found = docs.select("doc_id", quality_classifier.quality_score(F.col("text"), model).alias("score")).withColumn("is_good", (F.col("score") >= 0.3).cast("int"))
    assert found.where("score between 0 and 1").count() == docs.count()
    assert accuracy(found, docs, "is_good", "good") > 0.97


def test_toxic_documents_and_their_sentences(docs):
    seen = docs.where(fold(F.col("doc_id"), 3) > 0)
    model = toxicity.train(seen.select("doc_id", F.col("toxic").alias("label")), seen)
    found = toxicity.score_toxicity(docs, model).withColumn("is_toxic", (F.col("score") >= 0.7).cast("int"))
    assert found.where("score between 0 and 1").count() == docs.count()
    assert accuracy(found, docs, "is_toxic", "toxic") > 0.97
    for r in found.join(docs, "doc_id").where("is_toxic = 1 and toxic = 1").limit(50).collect():
        assert any("blorg" in r.text.split(". ")[k] for k in r.sentences)


def test_language_of_held_out_texts(docs):
    found = language.identify_language(docs, language.train(docs.where(fold(F.col("doc_id"), 3) > 0)))
    assert accuracy(found, docs, "lang_pred", "lang") > 0.99
    odd = {r.doc_id: (r.lang_pred, r.score) for r in found.where("doc_id >= 9000").collect()}
    assert odd[9000] == odd[9001] == odd[9002] == ("und", 0) and odd[9003][0] in PARTS


def test_rare_language_is_learned_in_a_large_table(spark):
    rng = random.Random(8)
    rows = [(i, words(rng, PARTS["cc" if i % 400 == 0 else "aa" if i % 2 else "bb"], 30), "cc" if i % 400 == 0 else "aa" if i % 2 else "bb") for i in range(8000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language.identify_language(docs, language.train(docs.where("doc_id % 800 <> 0"), most=20))
    assert {r.lang_pred for r in found.where("doc_id % 800 = 0").collect()} == {"cc"}
    assert found.join(docs, "doc_id").where("lang_pred <> lang").count() < 80


def test_without_training_rows(docs):
    none = docs.limit(0)
    assert quality_classifier.train(none.select("doc_id", F.col("good").alias("label")), none) is None
    assert toxicity.train(none.select("doc_id", F.col("toxic").alias("label")), none) is None
    assert language.train(none) is None
    assert {r.score for r in docs.select(quality_classifier.quality_score(F.col("text"), None).alias("score")).collect()} == {0.5}
    assert {r.score for r in toxicity.score_toxicity(docs, None).collect()} == {0}
    assert {r.lang_pred for r in language.identify_language(docs, None).collect()} == {"und"}


def test_toxicity_learns_from_tiny_and_very_long_samples(spark):
    tiny = spark.createDataFrame([(1, "you fool", 1), (2, "good day", 0)], "doc_id long, text string, label int")
    scores = toxicity.score_toxicity(tiny, toxicity.train(tiny.select("doc_id", "label"), tiny)).collect()
    assert len(scores) == 2 and all(0 <= r.score <= 1 for r in scores)
    rows = [(i, ("awful fool. " if i % 2 else "a kind word. ") * (400_000 if i < 4 else 3), i % 2) for i in range(60)]
    long = spark.createDataFrame(rows, "doc_id long, text string, label int")
    scores = toxicity.score_toxicity(long, toxicity.train(long.select("doc_id", "label"), long)).collect()
    assert all((r.score >= 0.5) == (r.doc_id % 2 == 1) for r in scores if r.doc_id >= 4)
