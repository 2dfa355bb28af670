"""URL filter: allow and block entries in a trie over reversed host labels, then path segments."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# (host, path, verdict): each entry covers a host with its subdomains and the paths that start with path.
SITE_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
_SEGMENT = re.compile("[^/]*/|[^/]+$")


class UrlTrie:
    """Nested dictionaries: labels from the last to the first, and at each host its path segments.

    A segment holds its closing slash. The part of an entry's path after the last slash is kept
    aside, because it covers every segment that starts with it.
    """

    def __init__(self, entries: Iterable[tuple[str, str, str]]):
        self.root: dict = {}
        for host, path, verdict in entries:
            node = self.root
            for label in reversed(host.lower().split(".")):
                node = node.setdefault("hosts", {}).setdefault(label, {})
            node = node.setdefault("paths", {})
            *whole, rest = _SEGMENT.findall(path) or [""]
            if rest.endswith("/"):
                whole, rest = [*whole, rest], ""
            for segment in whole:
                node = node.setdefault("next", {}).setdefault(segment, {})
            node.setdefault("starts", {})[rest] = (host + path, verdict)

    def match(self, host: str, path: str) -> tuple[str | None, str | None]:
        """The entry with the longest host, then the longest path, that covers a URL."""
        found, node = (None, None), self.root
        segments = _SEGMENT.findall(path)
        for label in [*reversed(host.split(".")), None] if host else ():
            found = self._path(node["paths"], segments) or found if "paths" in node else found
            node = node.get("hosts", {}).get(label)
            if node is None:
                break
        return found

    @staticmethod
    def _path(node: dict, segments: list[str]) -> tuple[str, str] | None:
        found = None
        for segment in [*segments, ""]:
            starts = [s for s in node.get("starts", ()) if segment.startswith(s)]
            found = node["starts"][max(starts, key=len)] if starts else found
            node = node.get("next", {}).get(segment)
            if node is None:
                break
        return found


def filter_urls(pages: DataFrame, entries: Iterable[tuple[str, str, str]] = SITE_RULES, default: str = "allow", id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Judge every URL: its id, host, path, the entry that decides (rule) and the verdict.

    The most specific entry wins, whether it allows or blocks; a URL without one gets
    ``default``. A null URL, or one without ``://``, has an empty host and path and matches
    nothing. The entries come as Python values, so they fit the memory of the process that
    builds the trie, and one broadcast takes them to the executors.
    """
    trie = pages.sparkSession.sparkContext.broadcast(UrlTrie(entries))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [trie.value.match(*x) for x in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([r for r, _ in found], pa.string()), pa.array([v or default for _, v in found], pa.string())],
                [*batch.schema.names, "rule", "verdict"])

    url = F.coalesce(F.col(url_col), F.lit(""))
    part = lambda group: F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)([^?#]*)", group)
    host = F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    split = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), part(2).alias("path"))
    kind = split.schema["page_id"].dataType.simpleString()
    return split.mapInArrow(judge, f"page_id {kind}, host string, path string, rule string, verdict string")


def judged_urls(spark, data_dir: str) -> DataFrame:
    """The site rules' verdict on the URL of every page."""
    return filter_urls(spark.read.parquet(f"{data_dir}/pages.parquet"))
