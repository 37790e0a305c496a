"""Allow and block URLs by host and path rules held in a trie.

A rule such as ``example.net/en/`` covers its host, all subdomains, and every
path that starts with the rule's path. The trie is keyed by host labels from
the top-level domain down and then by path segments, so judging a URL takes as
many steps as it has labels and segments, however many rules there are. The
longest fitting rule decides, whether it allows or blocks.
"""

from __future__ import annotations

from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee.llm.tables import read

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

SITE_RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]

VERDICT = "rule string, verdict string"


class _Node:
    """One host label or path segment: its children, and the rules that end here."""

    __slots__ = ("below", "paths", "ends", "longest")

    def __init__(self) -> None:
        self.below: dict[str, _Node] = {}
        self.paths: _Node | None = None
        self.ends: dict[str, tuple[str, str]] = {}
        self.longest = 0

    def child(self, key: str) -> _Node:
        return self.below.setdefault(key, _Node())


class RuleTrie:
    """Longest-match lookup over ``(action, 'host/path')`` rules.

    Rules of equal length that fit the same URL are ranked by the longer host,
    and a rule given as both allow and block blocks.
    """

    def __init__(self, rules: Iterable[tuple[str, str]]) -> None:
        self.root = _Node()
        for action, rule in rules:
            if action not in ("allow", "block"):
                raise ValueError(f"unknown action {action!r}")
            host, slash, path = rule.partition("/")
            node = self.root
            for label in reversed(host.translate(str.maketrans(UPPER, LOWER)).split(".")):
                node = node.child(label)
            node.paths = node.paths or _Node()
            node = node.paths
            *whole, last = (slash + path).split("/")
            for segment in whole:
                node = node.child(segment)
            if node.ends.get(last, ("", "allow"))[1] == "allow":
                node.ends[last] = (rule, action)
            node.longest = max(node.longest, len(last))

    def match(self, host: str, path: str) -> tuple[str, str] | None:
        """The ``(rule, action)`` that decides this host and path, if any fits."""
        best, node, segments = None, self.root, path.split("/")
        for label in reversed(host.split(".")):
            node = node.below.get(label)
            if node is None:
                break
            found = self._match_path(node.paths, segments)
            if found and (best is None or len(found[0]) >= len(best[0])):
                best = found
        return best

    @staticmethod
    def _match_path(node: _Node | None, segments: list[str]) -> tuple[str, str] | None:
        found = None
        for k, segment in enumerate(segments):
            if node is None:
                break
            for n in range(min(len(segment), node.longest), -1, -1):
                if segment[:n] in node.ends:
                    found = node.ends[segment[:n]]
                    break
            node = node.below.get(segment) if k + 1 < len(segments) else None
        return found


def url_parts(url: str | Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both '' when it is null or has no '://'."""
    c = F.col(url) if isinstance(url, str) else url
    at = F.instr(c, "://")
    rest = F.when(at > 0, F.substr(c, at + 3)).otherwise(F.lit(""))
    rest = F.regexp_extract(F.coalesce(rest, F.lit("")), r"^[^?#]*", 0)
    host = F.substring_index(rest, "/", 1)
    return F.translate(host, UPPER, LOWER), F.substr(rest, F.length(host) + 1)


def judge_urls(
    df: DataFrame, rules: Iterable[tuple[str, str]], key: str = "page_id", url: str = "url", default: str = "allow"
) -> DataFrame:
    """``(key, host, path, rule, verdict)`` for every row of ``df``.

    ``rule`` is null and ``verdict`` is ``default`` where no rule fits, which
    includes null URLs and texts without a scheme. Repeated rows are judged
    alike and all kept. The trie is broadcast; its size is that of the rule
    list, which the caller already holds in memory.
    """
    trie = df.sparkSession.sparkContext.broadcast(RuleTrie(rules))

    @F.pandas_udf(VERDICT)
    def verdict(host: pd.Series, path: pd.Series) -> pd.DataFrame:
        match = trie.value.match
        found = [match(h, p) or (None, default) for h, p in zip(host, path)]
        return pd.DataFrame(found, columns=["rule", "verdict"])

    host, path = url_parts(url)
    parts = df.select(F.col(key), host.alias("host"), path.alias("path"))
    return parts.withColumn("v", verdict("host", "path")).select(key, "host", "path", "v.rule", "v.verdict")


def judge_pages(spark: SparkSession, root: str) -> DataFrame:
    """Judge every crawled page by the site rules."""
    return judge_urls(read(spark, root, "pages"), SITE_RULES)
