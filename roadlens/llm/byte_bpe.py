"""Byte-level BPE encoding and decoding of whole texts.

Texts repeat their words, so each distinct word of the corpus is encoded once. Slices of some
megabytes of text are cut into words by the tokenizer's split pattern. A slice keeps the order of
its words as places in a list of its distinct ones. Those lists are dealt out by a hash of the
word, so that equal words of all slices meet and are encoded once. Their ids go back to each
slice, which puts them in order again.

Decoding looks up every id in the table of token bytes.
"""

from __future__ import annotations

import base64
import hashlib
import os
from array import array
from collections.abc import Iterator, Mapping
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from roadlens.llm.words import slices
from roadlens.session import stored_by

# How texts are split before merging; words never merge with their neighbours.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Bytes of text in a slice, unless it holds a single text; words of all slices that a task encodes.
_SLICE, _TASK_WORDS = 12 << 20, 300_000
# Words put in order at once.
_PART = 1 << 18


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary of a rank file: a token in base64 and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _pack(numbers: np.ndarray) -> bytes:
    """Numbers below 2**32, compressed byte by byte: small ones leave long runs of zeros."""
    return zstandard.compress(np.asarray(numbers, "<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 7)


def _unpack(packed: bytes) -> np.ndarray:
    return np.frombuffer(np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1).T.tobytes(), "<u4")


def _pack_words(words: list[bytes]) -> bytes:
    """Words with a byte between them that UTF-8 never uses."""
    return zstandard.compress(b"\xff".join(words))


def _cut(pattern: str):
    """One row for each slice of texts: their ids and word counts, its distinct words, commonest first, and each word's place among those."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, number = regex.compile(pattern).findall, TaskContext.get().partitionId() << 32
        for batch in slices(batches, 1, _SLICE):
            sizes, found = [], []
            for part in slices([batch], 1, 1 << 19):
                words = [find(text) if text else [] for text in part.column(1).to_pylist()]
                sizes += map(len, words)
                found.append(pa.array(chain.from_iterable(words), pa.string()))
            coded = pa.chunked_array(found).dictionary_encode()  # its chunks share one dictionary
            del found, words
            code, known = np.concatenate([x.indices.to_numpy() for x in coded.chunks]), coded.chunk(0).dictionary
            order = np.argsort(-np.bincount(code, minlength=len(known)), kind="stable")
            place = np.empty(len(order), np.uint32)
            place[order] = np.arange(len(order))
            number += 1
            yield pa.RecordBatch.from_arrays(
                [pa.array([number]), pa.array([batch.column(0).to_pylist()], pa.list_(batch.schema.types[0])), pa.array([_pack(np.array(sizes))]), pa.array([_pack(place[code])]),
                 pa.array([len(order)]), pa.array([_pack_words(known.take(order).cast(pa.binary()).to_pylist())])],
                ["slice", "ids", "sizes", "places", "n_words", "words"])

    return run


def _deal(parts: int):
    """Split each slice's words by their hash, so that equal words of all slices meet."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, packed in zip(*(x.to_pylist() for x in batch.columns), strict=True):
                words = np.array(zstandard.decompress(packed).split(b"\xff"), object)
                part = np.fromiter(map(crc32, words), np.int64, len(words)) % parts
                order = np.argsort(part, kind="stable")
                used, first = np.unique(part[order], return_index=True)
                places = np.split(order, first[1:])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(used), pa.array([number] * len(used)), pa.array([_pack(x) for x in places]), pa.array([_pack_words(words[x].tolist()) for x in places])],
                    ["part", "of", "places", "words"])

    return run


def _encode_words(ranks):
    """Replace words by their token ids. All equal words come to the same task, which encodes them once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # With a pattern that never splits, every text is merged as one word.
        merge = tiktoken.Encoding("words", pat_str=r"(?s).+", mergeable_ranks=ranks.value, special_tokens={}).encode_ordinary
        known: dict[bytes, bytes] = {}
        for batch in batches:
            sizes, tokens = [], []
            for packed in batch.column(2).to_pylist():
                words = zstandard.decompress(packed).split(b"\xff")
                known.update((w, array("I", merge(w.decode())).tobytes()) for w in words if w not in known)
                found = [known[w] for w in words]
                sizes.append(_pack(np.fromiter(map(len, found), np.uint32, len(found)) // 4))
                tokens.append(_pack(np.frombuffer(b"".join(found), np.uint32)))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(sizes, pa.binary()), pa.array(tokens, pa.binary())], ["of", "places", "sizes", "tokens"])

    return run


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers starts[i] to starts[i] + sizes[i] - 1 for all i in order."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def _reassemble(cut: pa.Table, words: pa.Table) -> pa.Table:
    """One slice's texts as token ids, from its order of words and the ids of each word."""
    places, sizes, tokens = (np.concatenate([np.zeros(0, np.uint32), *map(_unpack, words[x].to_pylist())]) for x in ("places", "sizes", "tokens"))
    size, first = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
    size[places], first[places] = sizes, np.cumsum(sizes, dtype=np.int64) - sizes
    place, counts = _unpack(cut["places"][0].as_py()), _unpack(cut["sizes"][0].as_py())
    # A part of the slice at a time, so that little memory is held besides the result.
    parts = [place[i : i + _PART] for i in range(0, len(place), _PART)]
    found = np.concatenate([np.zeros(0, np.uint32), *(tokens[_ranges(first[x], size[x])] for x in parts)]).view(np.int32)
    ends = np.concatenate([np.zeros(1, np.int64), *(size[x] for x in parts)]).cumsum()[np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])]
    return pa.table({"doc_id": cut["ids"].combine_chunks().flatten(), "tokens": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(found))})


def encode(docs: DataFrame, ranks: Mapping[bytes, int], pattern: str = PATTERN, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every whole text: doc_id and tokens.

    Null and empty texts have no tokens. Repeated rows, also those with a null id, are encoded
    apart, and other columns aren't read. ``ranks`` holds the vocabulary, so its size is that of
    a tokenizer's file, whatever the number of texts.
    """
    sent = docs.sparkSession.sparkContext.broadcast(dict(ranks))
    kind = docs.schema[id_col].dataType.simpleString()
    found = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    cut = found.mapInArrow(_cut(pattern), f"slice long, ids array<{kind}>, sizes binary, places binary, n_words long, words binary")
    cut = stored_by(cut, "slices", "slice")  # the order of words is by far the largest part and stays where it is
    parts = 1 + (cut.agg(F.sum("n_words")).first()[0] or 0) // _TASK_WORDS
    dealt = cut.where("n_words > 0").select("slice", "words").mapInArrow(_deal(parts), "part long, of long, places binary, words binary")
    encoded = dealt.repartition(parts, "part").select("of", "places", "words").mapInArrow(_encode_words(sent), "of long, places binary, sizes binary, tokens binary")
    order = cut.select("slice", "ids", "sizes", "places")
    return order.groupBy("slice").cogroup(encoded.groupBy("of")).applyInArrow(_reassemble, f"doc_id {kind}, tokens array<int>")


def _decode(ranks):
    """Add the bytes of each row's tokens as a last column."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table: list[bytes | None] = [None] * (max(ranks.value.values(), default=-1) + 1)
        for token, rank in ranks.value.items():
            table[rank] = token
        known = pa.array(table, pa.large_binary())
        for batch in batches:
            tokens = batch.column(batch.schema.get_field_index("tokens"))
            found = known.take(tokens.flatten())
            starts = np.frombuffer(found.buffers()[1], np.int64, len(found) + 1, found.offset * 8)
            ends = np.concatenate([[0], np.cumsum(tokens.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))])
            texts = pa.Array.from_buffers(pa.large_binary(), len(tokens), [None, pa.py_buffer(starts[ends].tobytes()), found.buffers()[2]])
            yield pa.RecordBatch.from_arrays([*batch.columns, texts.cast(pa.binary())], [*batch.schema.names, "decoded"])

    return run


def decode(encoded: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """The bytes that token ids stand for, as column ``decoded`` beside the others; null ids give no bytes.

    An id outside the vocabulary is an error.
    """
    sent = encoded.sparkSession.sparkContext.broadcast(dict(ranks))
    return encoded.mapInArrow(_decode(sent), StructType([*encoded.schema.fields, StructField("decoded", BinaryType())]))


def digests(encoded: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Decode token ids and keep their number, the SHA-256 of the ids as unsigned 32-bit numbers,
    lowest byte first, and that of the decoded bytes."""
    sent = encoded.sparkSession.sparkContext.broadcast(dict(ranks))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        small = (batch.slice(i, 500) for batch in batches for i in range(0, batch.num_rows, 500))
        for batch in _decode(sent)(small):
            ids, tokens, texts = batch.columns
            numbers = [hashlib.sha256(np.asarray(t.values, "<u4").tobytes()).hexdigest() for t in tokens]
            yield pa.RecordBatch.from_arrays(
                [ids, tokens.value_lengths().cast(pa.int64()), pa.array(numbers, pa.string()), pa.array([hashlib.sha256(t.as_buffer()).hexdigest() for t in texts], pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "tokens").mapInArrow(run, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encoded_documents(spark, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document encoded and decoded again: its number of tokens and digests of the ids and of the decoded bytes.

    The vocabulary is ``byte_bpe_50k.tiktoken`` in ``tokenizer_dir``, or in the folder that
    TOKENIZER_DIR names.
    """
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return digests(encode(spark.read.parquet(f"{data_dir}/documents.parquet"), ranks), ranks)
