"""Allow and block rules for urls, found by a sort-merge range join.

With its labels reversed, a host stands next to its subdomains in sort order,
so a rule for a host and all below it is one interval.  Urls are sorted by
that key over the cluster, and each task sweeps its part once next to the
sorted rules, with a stack of the rules whose interval is open.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.llm.columns import keeps_columns

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class UrlRule:
    """Fits ``host`` and its subdomains where the url's path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def text(self) -> str:
        return self.host + self.path


#: The rules that the corpus is judged by.
RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


class _Paths:
    """The rules of one host; the longest whose path begins a given path is found by its prefixes' lengths."""

    def __init__(self, key: tuple[str, ...]) -> None:
        self.key = key
        self.rules: dict[str, UrlRule] = {}
        self.lengths: list[int] = []

    def longest(self, path: str) -> UrlRule | None:
        return next((rule for n in self.lengths if n <= len(path) and (rule := self.rules.get(path[:n]))), None)


def by_host(rules: Sequence[UrlRule]) -> list[_Paths]:
    """Rules grouped by host, in the order of reversed host labels; of equal hosts and paths the last counts."""
    found: dict[tuple[str, ...], _Paths] = {}
    for rule in rules:
        key = tuple(reversed(rule.host.split(".")))
        found.setdefault(key, _Paths(key)).rules[rule.path] = rule
    for group in found.values():
        group.lengths = sorted({len(p) for p in group.rules}, reverse=True)
    return [found[key] for key in sorted(found)]


class Sweep:
    """Walks over keys in ascending order and keeps the host rules that enclose the current one on a stack."""

    def __init__(self, rules: list[_Paths]) -> None:
        self.rules, self.keys = rules, [x.key for x in rules]
        self.next, self.open = 0, []

    def move(self, key: tuple[str, ...]) -> None:
        end = bisect_right(self.keys, key, lo=self.next)
        for group in self.rules[self.next : end]:
            self._close(group.key)
            self.open.append(group)
        self.next = end
        self._close(key)

    def _close(self, key: tuple[str, ...]) -> None:
        while self.open and key[: len(self.open[-1].key)] != self.open[-1].key:
            self.open.pop()

    def rule(self, path: str) -> UrlRule | None:
        """Of the open rules, the longest text whose path fits; the more specific host on a tie."""
        fits = [rule for group in self.open if (rule := group.longest(path))]
        return max(reversed(fits), key=lambda x: len(x.text), default=None)


@keeps_columns
def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], url_col: str = "url", default: str = "allow") -> DataFrame:
    """Add host, path, rule and verdict to ``pages``; columns of these names are replaced.

    host runs from after the first ``://`` to ``/``, ``?``, ``#`` or the end,
    with A-Z lower-cased; path from there to ``?``, ``#`` or the end.  A null
    url, or one without ``://``, has both empty and fits no rule.  Urls no rule
    fits get ``default`` and a null rule.  All columns take part in the sort,
    so select the needed ones first.  ``rules`` is held by every task: it is a
    list written by people, not a table that grows with the pages.
    """
    url = F.coalesce(F.col(url_col), F.lit(""))
    at = F.instr(url, "://")
    groups = by_host(rules)
    rows = (
        pages.withColumn("_rest", F.when(at > 0, url.substr(at + 3, F.length(url))).otherwise(F.lit("")))
        .withColumn("_name", F.regexp_extract("_rest", r"^[^/?#]*", 0))
        .withColumn("path", F.regexp_extract(F.col("_rest").substr(F.length("_name") + 1, F.length("_rest")), r"^[^?#]*", 0))
        .withColumn("host", F.translate("_name", _UPPER, _LOWER))
        .drop("_rest", "_name", "rule", "verdict")
        .withColumn("_key", F.reverse(F.split("host", r"\.")))
    )
    # the path and a hash of the url divide the rows of one busy host between tasks
    ordered = rows.repartitionByRange("_key", "path", F.xxhash64(url_col)).sortWithinPartitions("_key")

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state, last = Sweep(groups), None
        for batch in batches:
            names, verdicts = [], []
            for key, path in zip(batch["_key"].to_pylist(), batch["path"].to_pylist()):
                if key != last:
                    state.move(tuple(key))
                    last = key
                rule = state.rule(path)
                names.append(rule and rule.text)
                verdicts.append(rule.verdict if rule else default)
            yield batch.append_column("rule", pa.array(names, pa.string())).append_column("verdict", pa.array(verdicts, pa.string()))

    schema = T.StructType([*ordered.schema.fields, T.StructField("rule", T.StringType()), T.StructField("verdict", T.StringType())])
    return ordered.mapInArrow(sweep, schema).drop("_key")


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule and verdict for the url of every page."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, RULES).select("page_id", "host", "path", "rule", "verdict")
