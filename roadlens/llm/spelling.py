"""Spelling variants: words of a corpus that are one letter apart, grouped under their commonest form.

The vocabulary is kept as a trie in a table, one row for each prefix that several words share. A
frontier of states (word, position, node, edits) is joined with it level by level: a state at a
node moves on to those child nodes that its word allows. An unedited state takes another letter
than its own or passes over one, once; from then on every letter must fit. States that end their
word where another one ends are pairs of neighbours.

Two words that are one letter apart share a prefix or a suffix of half their length. So words are
entered twice, forwards and backwards, and edits are tried in their second halves only, where few
words share a node.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.llm.words import slices
from roadlens.session import stored

# Runs of Latin letters, after A-Z are lower-cased.
LETTERS = re.compile("[a-zÀ-ÿ]+")
# Words handled in a task; small tables would otherwise end up in one.
_TASK_WORDS = 20_000
# Nodes of a level that are broadcast at most, some 100 bytes each.
_BROADCAST_NODES = 100_000
_FORWARD, _BACKWARD, _END = ">", "<", "\0"


def word_counts(docs: DataFrame, text_col: str = "text", min_letters: int = 5, min_count: int = 3) -> DataFrame:
    """The vocabulary of whole texts: word and n, its occurrences. Only A-Z are lower-cased; a null text has no words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 0):
            words = pa.array(chain.from_iterable(LETTERS.findall(text.encode().lower().decode()) for text in batch.column(0).to_pylist() if text), pa.string())
            yield pa.RecordBatch.from_arrays(pc.value_counts(words).flatten(), ["word", "n"])

    counts = docs.select(text_col).mapInArrow(count, "word string, n long").where(F.length("word") >= min_letters)
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _letter(word: str, at: Column) -> Column:
    return F.substr(word, at + 1, F.lit(1))


def entries(vocabulary: DataFrame) -> DataFrame:
    """Each word forwards and backwards, with a mark before and after it, and where its edits start."""
    half = F.floor(F.length("word") / 2).cast("int")
    return vocabulary.select(F.inline(F.array(
        F.struct(F.concat(F.lit(_FORWARD), "word", F.lit(_END)).alias("word"), (half + 1).alias("start")),
        F.struct(F.concat(F.lit(_BACKWARD), F.reverse("word"), F.lit(_END)).alias("word"), (F.length("word") - half + 1).alias("start")))))


def trie(words: DataFrame) -> DataFrame:
    """Prefixes that begin several entries: depth, node (the prefix) and its children.

    A child has its letter, and the whole entry if it leads to only one. Prefixes that end before
    an entry's edits start aren't needed.
    """
    at = F.col("depth")
    prefixes = words.select("word", F.explode(F.sequence(F.col("start") + 1, F.length("word"))).alias("depth"))
    prefixes = prefixes.groupBy("depth", F.left("word", at).alias("prefix")).agg(F.min("word").alias("one"), F.max("word").alias("last"))
    child = F.struct(F.right("prefix", F.lit(1)).alias("letter"), F.when(F.col("one") == F.col("last"), F.col("one")).alias("only"))
    nodes = prefixes.groupBy((at - 1).alias("depth"), F.left("prefix", at - 1).alias("node")).agg(F.collect_list(child).alias("children"))
    # A node that leads to one entry is never entered: its parent names the entry.
    return nodes.where((F.size("children") > 1) | F.col("children")[0]["only"].isNull())


def neighbours(vocabulary: DataFrame) -> DataFrame:
    """All pairs (a, b) of words that differ by one inserted, deleted or replaced letter, each pair once.

    There is one join for each letter of the longest prefix or suffix that two words share.
    """
    words = stored(entries(vocabulary.select("word").repartition(1 + vocabulary.count() // _TASK_WORDS)), "entries")
    nodes = stored(trie(words).sortWithinPartitions("depth"), "trie")
    sizes = dict(nodes.groupBy("depth").count().collect())
    at, letter, own = F.col("at"), F.col("letter"), _letter("word", F.col("at"))
    last = F.length("word") - 1
    frontier, ended = None, []
    for depth in range(min(sizes, default=0), max(sizes, default=-1) + 1):
        here = F.lit(depth)
        # Of equal letters in a row only the last is passed over.
        passes = F.when(_letter("word", here) != _letter("word", here + 1), F.struct((here + 1).alias("at"), F.lit(1).alias("edits")))
        edits = F.array_compact(F.array(F.struct(here.alias("at"), F.lit(0).alias("edits")), passes))
        states = words.where((F.col("start") <= depth) & (last > depth)).select("word", F.left("word", here).alias("node"), F.inline(edits))
        states = states if frontier is None else states.union(frontier.where("only is null").select("word", "node", "at", F.lit(1)))
        level = nodes.where(F.col("depth") == depth).select("node", "children")
        level = F.broadcast(level) if sizes.get(depth, 0) <= _BROADCAST_NODES else level
        moves = states.join(level, "node").select("word", "node", "at", "edits", F.inline("children"))
        moves = moves.where(F.when(F.col("edits") == 1, letter == own).otherwise(letter > own))
        # Where only one entry is left, all the rest must fit.
        moves = moves.where(F.col("only").isNull() | (F.substr("word", at + 2) == F.substr("only", here + 2)))
        frontier = stored(moves.select("word", F.concat("node", "letter").alias("node"), (at + 1).alias("at"), "only"), "frontier")
        ended.append(frontier.where("only is not null").select("word", "only"))
    pairs = words.select("word", F.col("word").alias("only")).limit(0)
    for found in ended:
        pairs = pairs.union(found)
    plain = lambda x: F.when(F.left(x, F.lit(1)) == _FORWARD, F.substr(x, F.lit(2), F.length(x) - 2)).otherwise(F.reverse(F.substr(x, F.lit(2), F.length(x) - 2)))
    return pairs.select(plain(F.col("word")).alias("a"), plain(F.col("only")).alias("b")).distinct()


def spelling_variants(vocabulary: DataFrame) -> DataFrame:
    """Group the words of a vocabulary (word, n) under their usual spelling.

    Returns word, form, root, n, n_near and form_n. n_near counts the words one letter away.
    ``form`` is the commonest of them, of several the first in code-point order, if it occurs at
    least twice as often as the word; else it is null. ``root`` follows the forms to the last one.
    A null word or an empty vocabulary gives no rows.
    """
    vocabulary = stored(vocabulary.where("word is not null").select("word", "n"), "vocabulary")
    pairs = stored(neighbours(vocabulary), "neighbours")
    both = pairs.union(pairs.select("b", "a")).toDF("word", "near")
    counts = vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    best = both.join(counts, "near").groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    usual = -F.col("best.n") >= 2 * F.col("n")
    found = vocabulary.join(best, "word", "left").select(
        "word", F.when(usual, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(usual, -F.col("best.n")).alias("form_n"))
    found = stored(found, "variants")

    # Counts double from form to form, so chains are short; each step halves what is left of them.
    links = found.where("form is not null").select("word", F.col("form").alias("root"))
    most = found.agg(F.max("n")).first()[0] or 1
    for _ in range(math.ceil(math.log2(math.log2(most) + 1)) if most > 1 else 0):
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = stored(links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
    return found.join(links, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
