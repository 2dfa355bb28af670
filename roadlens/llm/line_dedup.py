"""Removal of boilerplate lines that many sites share.

A line is boilerplate if enough distinct sites have it, in as many different texts: a page that was
copied to many sites is one text, so its lines don't count as shared. HyperLogLog sketches, merged
by the aggregation, estimate both numbers in a few bytes for each line. Only lines with an estimate
near the limit are counted exactly.

Copies of a story often differ in a line or two, such as the name of the site. Pages that mostly
consist of several shared lines therefore count as one text if they have those lines in common.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm.tables import free_name, small_side
from roadlens.session import stored

# Relative standard error of a sketch; estimates within four of them of the limit are counted.
SKETCH_ERROR = 0.15
# Shared lines from which on a page can be a copy of a story.
STORY_LINES = 3


def _count(rows: DataFrame, what: str, least: int) -> DataFrame:
    """Lines that occur with at least ``least`` distinct values of a column."""
    return rows.select("line", what).distinct().where(F.col(what).isNotNull()).groupBy("line").count().where(F.col("count") >= least)


def shared_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """Hashes of the lines on at least ``min_sites`` distinct sites and in as many different texts.

    ``lines`` has line, site, page (a hash of the whole text), chars (the line's length) and
    all_chars (that of all lines of the page).
    """
    places = ("site", "page")
    spread = lines.groupBy("line").agg(*(F.approx_count_distinct(x, SKETCH_ERROR).alias(x) for x in places))
    found = stored(spread.where(F.least(*places) >= min_sites * (1 - 4 * SKETCH_ERROR)), "spread")
    for x in places:
        near = F.col(x) <= min_sites * (1 + 4 * SKETCH_ERROR)
        enough = _count(lines.join(small_side(found.where(near).select("line")), "line"), x, min_sites)
        found = stored(found.where(~near).union(found.join(enough, "line", "left_semi")), "boilerplate")

    # A page of mostly shared lines goes by the smallest of them, which near copies have in common.
    rows = stored(lines.join(small_side(found.select("line")), "line").select("line", "page", "chars", "all_chars").distinct(), "shared")
    stories = rows.groupBy("page").agg(F.count("*").alias("n"), F.sum("chars").alias("chars"), F.max("all_chars").alias("all"), F.min("line").alias("story"))
    stories = stories.where((F.col("n") >= STORY_LINES) & (2 * F.col("chars") > F.col("all"))).select("page", "story")
    texts = rows.join(stories, "page", "left").select("line", F.coalesce("story", "page").alias("text"))
    return _count(texts, "text", min_sites).select("line")


def remove_shared_lines(docs: DataFrame, min_sites: int = 10, id_col: str = "doc_id", text_col: str = "text", site_col: str = "source") -> DataFrame:
    """``docs`` with boilerplate lines cut out of the texts, and every other column as it was.

    Lines are compared without white space at their ends; those without a word stay. Boilerplate
    goes whatever its share of a text, so a page of nothing else ends up without lines. Copies of a
    page or a story, also with differing bylines, keep the lines that only they have, for
    near-duplicate removal to judge. Null and empty texts stay as they are, a null site doesn't count as one, and
    repeated rows are treated alike.
    """
    text, id_name, text_name, cut_name = F.col(text_col), *(free_name(docs, x) for x in ("_id", "_text", "_cut"))
    line = F.transform(F.split(text, "\n", -1), lambda x: F.btrim(x, F.lit(" \t\r")))
    keys = [F.col(id_col).alias("id"), F.xxhash64(text).alias("key")]
    joined = F.array_join(F.array_remove(line, ""), "\n")
    # Hashes of whole texts are taken before the lines are spread over rows, once for each text.
    whole = docs.where(text != "").select(*keys, F.col(site_col).alias("site"), F.xxhash64(joined).alias("page"), F.length(joined).alias("all_chars"), line.alias("all"))
    cut = whole.select("id", "key", "site", "page", "all_chars", F.posexplode("all").alias("at", "line"))
    lines = stored(cut.where("line <> ''").withColumns({"chars": F.length("line"), "line": F.xxhash64("line")}), "lines")

    boilerplate = small_side(stored(shared_lines(lines, min_sites), "boilerplate"))
    found = lines.join(boilerplate, "line").groupBy(F.col("id").alias(id_name), F.col("key").alias(text_name)).agg(F.collect_set("at").alias(cut_name))
    both = docs.withColumns({id_name: F.col(id_col), text_name: F.xxhash64(text)}).join(found, [id_name, text_name], "left")
    parts = F.split(text, "\n", -1)
    rest = F.array_join(F.transform(F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), cut_name), lambda i: F.get(parts, i)), "\n")
    return both.withColumn(text_col, F.when(F.col(cut_name).isNull(), text).otherwise(rest)).select(*docs.columns)


def documents_without_shared_lines(spark, data_dir: str) -> DataFrame:
    """All documents without the lines that ten or more sources share."""
    return remove_shared_lines(spark.read.parquet(f"{data_dir}/documents.parquet"))
