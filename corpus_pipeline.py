"""From raw documents to a training corpus, in five stages.

Each stage takes (spark, docs, data folder) and returns the documents that it keeps. ``run``
writes every stage's result and reads it back, so a failed stage starts from the last one's files.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm.decontamination import benchmark_overlap, contaminated
from roadlens.llm.line_dedup import remove_shared_lines
from roadlens.llm.mixing import mix_documents
from roadlens.llm.near_duplicates import near_duplicates
from roadlens.llm.quality_classifier import GOOD, labelled_model, quality_score
from roadlens.llm.tables import small_side
from roadlens.session import stored


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """Documents whose doc_id isn't in ``dropped``."""
    return docs.join(small_side(stored(dropped.select("doc_id"), "dropped")), "doc_id", "left_anti").select(*docs.columns)


def once(docs: DataFrame) -> DataFrame:
    """One row for each doc_id; rows without one all stay."""
    repeated = stored(docs.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated")
    if repeated.isEmpty():
        return docs
    repeated = small_side(repeated)
    return docs.join(repeated, "doc_id", "left_anti").unionByName(docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]))


def good_quality(spark, docs, data_dir):
    """Drop documents that the quality classifier rejects.

    Null and empty texts get the score of a text without any character pair. Repeated rows are
    judged alike. Without labels everything stays.
    """
    model, _ = labelled_model(spark, data_dir)
    return docs.where(quality_score(F.col("text"), model) >= GOOD)


def unshared_lines(spark, docs, data_dir):
    """Cut out boilerplate lines that many sources share. All rows stay, null and empty texts as they are."""
    return remove_shared_lines(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def one_of_each(spark, docs, data_dir):
    """Keep one document of each group of near duplicates.

    Texts are compared by pairs of words, as short ones with a few edits differ in most of their
    longer runs. Of rows with the same doc_id one is kept. Null and empty texts all stay.
    """
    return without(once(docs), near_duplicates(docs, shingle=2).where("not kept"))


def clean_of_benchmark(spark, docs, data_dir):
    """Drop documents of which benchmark text makes up a twentieth or more. Null and empty texts stay."""
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return without(docs, benchmark_overlap(docs, items).where(contaminated()))


def mixed_sources(spark, docs, data_dir):
    """Take each source's documents as often as the mix wants them. Texts without words add nothing to a mix and may go."""
    return mix_documents(docs)


STAGES = [
    ("quality", good_quality),
    ("line_dedup", unshared_lines),
    ("near_duplicates", one_of_each),
    ("decontamination", clean_of_benchmark),
    ("mixing", mixed_sources),
]


def run(spark, data_dir):
    """Apply all stages to the documents of a data folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
