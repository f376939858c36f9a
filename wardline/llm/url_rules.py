"""Allow and block lists for URLs, matched in one walk down a trie.

The trie's upper part is the host's labels from the last to the first, its
lower part the path's segments. A rule fits its host and all subdomains if the
path starts with the rule's path, which may end inside a segment. Of the rules
that fit, the longest as written decides, whether it allows or blocks; of two
equally long ones, the one that blocks. URLs that no rule fits get a default.

The trie is built from a list the caller passes and broadcast, once for each
executor, so its size is that of the list and not of the data. A null URL, or
one without ``://``, has an empty host and path and fits no rule.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.sources.tables import scan_table

ALLOW, BLOCK = "allow", "block"

#: The rules of the standing crawl policy: verdict, host and path.
CRAWL_RULES = ((ALLOW, "org/"), (BLOCK, "example.org/es/"), (BLOCK, "example.org/en/1"),
               (ALLOW, "com/fr/"), (BLOCK, "com/de/"))


class UrlTrie:
    """Rules by reversed host label, then by path segment."""

    def __init__(self, rules: Iterable[tuple[str, str]]):
        self._root: dict = {}
        for verdict, rule in rules:
            host, _, path = rule.partition("/")
            node = self._root
            for label in reversed(host.split(".")):
                node = node.setdefault("hosts", {}).setdefault(label, {})
            *whole, rest = path.split("/") if "/" in rule else [None]
            for segment in whole:
                node = node.setdefault("paths", {}).setdefault(segment, {})
            node.setdefault("ends", []).append((rest, rule, verdict))

    def match(self, host: str, path: str) -> tuple[str, str] | None:
        """The longest rule that fits and its verdict."""
        best: tuple[int, bool, str, str] | None = None
        segments = path[1:].split("/") if path.startswith("/") else None
        node = self._root
        for label in reversed(host.split(".")):
            node = node.get("hosts", {}).get(label)
            if node is None:
                break
            for rule, verdict in self._below(node, segments):
                found = (len(rule), verdict == BLOCK, rule, verdict)
                best = found if best is None else max(best, found)
        return best and best[2:]

    @staticmethod
    def _below(node: dict, segments: list[str] | None) -> Iterator[tuple[str, str]]:
        """Rules at a host whose path begins the URL's; ``rest`` is a rule's last, open segment."""
        for depth, segment in enumerate([*(segments or ()), None]):
            for rest, rule, verdict in node.get("ends", ()):
                if rest is None and depth == 0 or (
                        None not in (rest, segment) and segment.startswith(rest)):
                    yield rule, verdict
            node = node.get("paths", {}).get(segment)
            if node is None:
                return


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str]], column: str = "url",
               default: str = ALLOW) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (null if none fits) and ``verdict`` to ``pages``.

    Columns of these names are replaced.
    """
    trie = pages.sparkSession.sparkContext.broadcast(UrlTrie(rules))

    @F.pandas_udf("rule string, verdict string")
    def judge(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        match = trie.value.match
        found = [match(h, p) or (None, default) for h, p in zip(hosts, paths)]
        return pd.DataFrame(found, columns=["rule", "verdict"])

    url = F.col(column)
    after = F.when(url.contains("://"), F.expr(
        f"substring(`{column}`, instr(`{column}`, '://') + 3)")).otherwise("")
    after = F.coalesce(after, F.lit(""))
    host = F.translate(F.regexp_extract(after, r"^[^/?#]*", 0),
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1)
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    split = pages.select(*kept, host.alias("host"), path.alias("path"))
    return (split.withColumn("_judged", judge("host", "path"))
            .select(*kept, "host", "path", "_judged.rule", "_judged.verdict"))


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """Judge every page's URL under ``root`` by the crawl policy."""
    pages = scan_table(spark, root, "pages", ["page_id", "url"])
    return judge_urls(pages, CRAWL_RULES).drop("url")
