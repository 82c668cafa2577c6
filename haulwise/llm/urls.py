"""Allow and block lists for page addresses, matched through a trie.

Rules name a host and a path prefix. Host labels are stored in reverse order
(``com``, ``example``, ``www``), then path segments, so that all rules that fit
an address lie on one walk from the root and the last one met is the longest.
The trie has a node per label and segment of the rules: its size is that of the
rule list, which the caller passes, and it travels to the tasks with the function.
"""

from __future__ import annotations

from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: (verdict, host, path prefix)
PAGE_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


class RuleTrie:
    """Rules by reversed host labels, then path segments.

    A node is a pair of dictionaries (next labels, next segments) with the rule
    that ends there. A path segment keeps its closing slash; a rule whose path
    ends inside a segment is kept in ``tails`` of the last whole segment's node.
    """

    def __init__(self, rules: Iterable[tuple[str, str, str]]):
        self.root = self._node()
        for verdict, host, path in rules:
            node = self.root
            for label in reversed(host.lower().split(".")):
                node = node["hosts"].setdefault(label, self._node())
            *whole, tail = path.split("/")
            for segment in whole:
                node = node["paths"].setdefault(segment + "/", self._node())
            node["tails"][tail] = (host + path, verdict)

    @staticmethod
    def _node() -> dict:
        return {"hosts": {}, "paths": {}, "tails": {}}

    def match(self, host: str, path: str) -> tuple[str, str] | None:
        """(rule, verdict) of the longest rule: most host labels first, then the longest path."""
        hosts = []
        node = self.root
        for label in reversed(host.split(".")):
            node = node["hosts"].get(label)
            if node is None:
                break
            hosts.append(node)
        for node in reversed(hosts):
            if found := self._longest_path(node, path):
                return found
        return None

    @staticmethod
    def _longest_path(node: dict, path: str) -> tuple[str, str] | None:
        best, rest = None, path
        while node is not None:
            fits = [tail for tail in node["tails"] if rest.startswith(tail)]
            if fits:
                best = node["tails"][max(fits, key=len)]
            segment, slash, rest = rest.partition("/")
            node = node["paths"].get(segment + slash) if slash else None
        return best


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str, str]], url: str = "url",
               default: str = "allow") -> DataFrame:
    """``pages`` with the columns host, path, rule and verdict (columns of those names are replaced).

    The host is what stands between the first ``://`` and the next ``/``, ``?``,
    ``#`` or the end, with A-Z in lower case; the path follows up to ``?``, ``#``
    or the end. A null url, or one without ``://``, has an empty host and path.
    A rule fits its host and all subdomains when the path starts with the rule's
    path. Without a fitting rule, ``rule`` is null and the verdict is ``default``.
    """
    trie = RuleTrie(rules)

    @F.pandas_udf("rule string, verdict string")
    def longest_rule(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        found = [trie.match(host, path) or (None, default) for host, path in zip(hosts, paths)]
        return pd.DataFrame(found, columns=["rule", "verdict"])

    host, path = [F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)", k)
                  for k in (1, 2)]
    host = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    kept = [F.col(f"`{c}`") for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    parted = pages.select(F.struct(*kept).alias("row"), host.alias("host"), path.alias("path"))
    judged = parted.withColumn("found", longest_rule("host", "path"))
    return judged.select("row.*", "host", "path", "found.rule", "found.verdict")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by the rule list: page_id, host, path, rule, verdict."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, PAGE_RULES).select("page_id", "host", "path", "rule", "verdict")
