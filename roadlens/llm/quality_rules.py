"""Quality rules as a short-circuit cascade.

Each rule names what is wrong with a text. A document goes with the first rule that it
breaks, and later rules aren't evaluated for it. Which rules come first is measured: on a
sample, each rule's running time and the share of documents that it rejects give its
rejections per second. The order never changes a verdict, only the work.
"""

from __future__ import annotations

import time
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.session import stored


WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"

# A document that fulfils one of these is rejected. Columns: those of text_measures and text.
RULES: Mapping[str, str] = {
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
    "word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
    "capitals": r"2 * regexp_count(text, '\\p{Lu}') > regexp_count(text, '\\p{L}')",
    "few_letters": r"10 * regexp_count(text, '\\p{L}') < 6 * word_chars",
    "unfinished_lines": r"10 * regexp_count(text, '(\\.\\.\\.|…)[ \\t]*(\\n|\\z)') > 3 * n_lines",
}


def text_measures(docs: DataFrame) -> DataFrame:
    """Word and line counts of each whole text, next to its doc_id and text.

    n_repeat_words counts the words that lie in a run of three words occurring twice or more:
    runs are sorted by hash, neighbours with an equal hash mark their start positions, and the
    positions that they cover are counted once.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda x: x.rlike(WORD))
    found = docs.select("doc_id", text.alias("text"), F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words"), lines.alias("lines"))
    found = found.select("doc_id", "text", F.size("words").cast("long").alias("n_words"), F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
                         F.transform("words", lambda x: F.xxhash64(x)).alias("words"),
                         F.size("lines").cast("long").alias("n_lines"), (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"))
    run = lambda x, i: F.xxhash64(x, F.get("words", i + 1), F.get("words", i + 2))
    found = found.withColumn("runs", F.transform(F.slice("words", 1, F.greatest(F.size("words") - 2, F.lit(0))), run))
    repeats = F.size("runs") > F.size(F.array_distinct("runs"))
    placed = F.array_sort(F.transform("runs", lambda x, i: F.struct(x.alias("run"), i.alias("at"))))
    found = found.withColumn("runs", F.when(repeats, placed))
    same = lambda x, i: F.coalesce(x.run == F.get("runs", i + 1).run, F.lit(False)) | F.coalesce(x.run == F.get("runs", i - 1).run, F.lit(False))
    covered = F.flatten(F.transform(F.filter("runs", same), lambda x: F.array(x.at, x.at + 1, x.at + 2)))
    return found.select("doc_id", "text", "n_words", "word_chars", F.regexp_count("text", F.lit(SYMBOL)).cast("long").alias("n_symbols"), "n_lines", "n_dup_lines",
                        F.coalesce(F.size(F.array_distinct(covered)), F.lit(0)).cast("long").alias("n_repeat_words"))


def order_rules(docs: DataFrame, rules: Mapping[str, str] = RULES, sample_rows: int = 2000) -> list[str]:
    """Rule names by rejections per second, measured on about ``sample_rows`` documents."""
    share = int(1_000_000 * min(1.0, sample_rows / max(docs.count(), 1)))
    sample = stored(text_measures(docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) <= share)), "rules")

    def seconds(check: Column) -> tuple[float, float]:
        began = time.perf_counter()
        found = sample.agg(F.avg(check.cast("int"))).first()[0] or 0.0
        return time.perf_counter() - began, found

    seconds(F.lit(True))
    idle, _ = seconds(F.lit(True))
    measured = {name: seconds(F.expr(rule)) for name, rule in rules.items()}
    return sorted(rules, key=lambda name: -measured[name][1] / max(measured[name][0] - idle, 0.001))


def first_broken_rule(order: list[str], rules: Mapping[str, str] = RULES) -> Column:
    """The first rule that a row breaks, or null; CASE stops at the first match."""
    return F.expr("CASE " + " ".join(f"WHEN {rules[name]} THEN '{name}'" for name in order) + " END")


def quality_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: Mapping[str, str] = RULES) -> DataFrame:
    """Judge every whole text: its measures, base_failed, kept and the first rule it breaks.

    base_failed marks texts of under 50 words or with more than half of the words in repeated
    runs; they break "too_short" or "repetitive" before any other rule. A null text is an empty
    one. Repeated rows are judged apart, and an empty table gives an empty result.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    order = order_rules(docs, rules)
    judged = text_measures(docs)
    base = F.when(F.col("n_words") < 50, "too_short").when(F.col("n_repeat_words") * 100 > F.col("n_words") * 50, "repetitive")
    broken = F.coalesce(base, first_broken_rule(order, rules))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    judged = judged.select("doc_id", *counts, base.isNotNull().alias("base_failed"), broken.alias("broken_rule"))
    return judged.select("doc_id", *counts, "base_failed", F.col("broken_rule").isNull().alias("kept"), "broken_rule")


def judged_documents(spark, data_dir: str) -> DataFrame:
    """The rules' verdict on every document."""
    return quality_rules(spark.read.parquet(f"{data_dir}/documents.parquet"))
