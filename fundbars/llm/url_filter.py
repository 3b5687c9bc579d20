"""Allow and block lists for URLs, as one trie over host labels and path segments.

A rule is a host and a path prefix.  It holds for URLs of that host and its
subdomains whose path starts with the prefix.  The trie starts with the host's
labels from the right and goes on with the path's segments; of all rules on a
URL's way the deepest decides: a longer host goes before a longer path.

Defined results: a URL without ``://``, or a null one, has an empty host and
path and gets the default verdict, as does any URL that no rule fits.  A rule
given twice for the same place is an error if its verdicts differ.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: The trie goes to every worker; longer lists than this are refused.
MAX_RULES = 1_000_000


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str = "/"


class _Node:
    """``next``: by host label or path segment; ``paths``: where the host ends; ``ends``: rules by the start of their last segment."""

    __slots__ = ("ends", "next", "paths")

    def __init__(self) -> None:
        self.next: dict[str, _Node] = {}
        self.paths: _Node | None = None
        self.ends: dict[str, Rule] = {}


def build_trie(rules: Iterable[Rule]) -> _Node:
    root = _Node()
    for count, rule in enumerate(rules, 1):
        if count > MAX_RULES:
            raise ValueError(f"more than {MAX_RULES} rules")
        node = root
        for label in reversed(rule.host.lower().split(".")):
            node = node.next.setdefault(label, _Node())
        node.paths = node = node.paths or _Node()
        *segments, last = rule.path.split("/")
        for segment in segments:
            node = node.next.setdefault(segment, _Node())
        if node.ends.setdefault(last, rule).verdict != rule.verdict:
            raise ValueError(f"{rule.host}{rule.path} is both allowed and blocked")
    return root


def find_rule(trie: _Node, host: str, path: str) -> Rule | None:
    """The longest rule for a URL."""
    best, node = None, trie
    for label in reversed(host.split(".")):
        node = node.next.get(label)
        if node is None:
            break
        if node.paths is not None:
            best = _on_path(node.paths, path) or best
    return best


def _on_path(node: _Node, path: str) -> Rule | None:
    best = None
    for segment in path.split("/"):
        if fitting := [last for last in node.ends if segment.startswith(last)]:
            best = node.ends[max(fitting, key=len)]
        node = node.next.get(segment)
        if node is None:
            break
    return best


def judge_urls(pages: DataFrame, rules: Iterable[Rule], url: str = "url", default: str = "allow") -> DataFrame:
    """Every row as struct ``row``, with ``host``, ``path``, ``rule`` (null if none fits) and ``verdict``."""
    trie = pages.sparkSession.sparkContext.broadcast(list(rules))
    host, path = (F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)", i) for i in (1, 2))
    capitals, small = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    rows = pages.select(F.struct("*").alias("row"), F.translate(host, capitals, small).alias("host"), path.alias("path"))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        root = build_trie(trie.value)
        for batch in batches:
            found = [find_rule(root, host, path) for host, path in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True)]
            names = pa.array([r and r.host + r.path for r in found], pa.string())
            verdicts = pc.fill_null(pa.array([r and r.verdict for r in found], pa.string()), default)
            yield pa.RecordBatch.from_arrays([*batch.columns, names, verdicts], ["row", "host", "path", "rule", "verdict"])

    text = [T.StructField(name, T.StringType()) for name in ("rule", "verdict")]
    return rows.mapInArrow(judge, T.StructType([*rows.schema.fields, *text]))
