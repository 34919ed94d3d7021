"""Allow and block rules for URLs, held in a Bloom filter cascade.

A rule is a host and the start of a path; it fits its host and all subdomains.
The keys a URL can match are its host's suffixes joined to the starts of its
path, so judging it takes only membership tests.  Those are answered by a
cascade of Bloom filters: the first encodes the listed keys, the second the
keys of the corpus that the first reports by mistake, the third the listed
keys that the second reports, and so on until nobody is reported by mistake.
For every key that occurs in the corpus the answer is exact, without a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """``verdict`` (allow or block) for a host and the start of a path."""

    verdict: str
    host: str
    path: str


class BloomFilter:
    """Bits for a set of keys at a given rate of false positives."""

    def __init__(self, keys: Iterable[str], rate: float, seed: int):
        keys = set(keys)
        self.seed = seed
        self.probes = max(1, round(-math.log2(rate)))
        self.size = max(64, math.ceil(len(keys) * self.probes / math.log(2)))
        bits = np.zeros(self.size, bool)
        for key in keys:
            bits[self._places(key)] = True
        self.bits = np.packbits(bits).tobytes()

    def _places(self, key: str) -> list[int]:
        hashed = xxhash.xxh3_128_intdigest(key, self.seed)
        step = (hashed >> 64) | 1
        return [(hashed + i * step) % self.size for i in range(self.probes)]

    def __contains__(self, key: str) -> bool:
        return all(self.bits[i >> 3] & (128 >> (i & 7)) for i in self._places(key))


class Cascade:
    """Exact membership of listed keys among the keys of a corpus."""

    def __init__(self, listed: Iterable[str], first_rate: float):
        self.levels = [BloomFilter(listed, first_rate, 0)]

    def complete(self, listed: Iterable[str], mistaken: set[str]) -> None:
        """Add levels until neither the listed keys nor ``mistaken`` (the
        corpus's other keys that pass the first level) are misjudged."""
        inside, outside = mistaken, set(listed)
        while inside:
            level = BloomFilter(inside, 0.5, len(self.levels))
            self.levels.append(level)
            inside, outside = {k for k in outside if k in level}, inside

    def __contains__(self, key: str) -> bool:
        for depth, level in enumerate(self.levels):
            if key not in level:
                return depth % 2 == 1
        return len(self.levels) % 2 == 1


def host(url: Column) -> Column:
    """Host of a URL: after the first ``://`` up to ``/``, ``?``, ``#`` or the
    end, with A-Z lower-cased.  Empty if the URL is null or has no ``://``."""
    return F.translate(_part(url, 1), UPPER, LOWER)


def path(url: Column) -> Column:
    """Path of a URL: from the end of the host up to ``?``, ``#`` or the end."""
    return _part(url, 2)


def _part(url: Column, group: int) -> Column:
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group)
    return F.coalesce(found, F.lit(""))


class RuleMatcher:
    """Finds the longest rule that fits a URL, with a cascade per verdict."""

    def __init__(self, rules: Iterable[Rule], keys_in_corpus: int):
        listed: dict[str, set[str]] = {}
        for rule in rules:
            listed.setdefault(rule.verdict, set()).add(rule.host + rule.path)
        self.lengths = sorted({len(r.path) for r in rules}, reverse=True)
        # About as many of the corpus's keys pass a first level by mistake as
        # it has rules, whatever the size of the corpus.
        self.cascades = {verdict: Cascade(keys, min(0.5, len(keys) / max(1, keys_in_corpus)))
                         for verdict, keys in sorted(listed.items())}

    def keys(self, host: str, path: str) -> list[str]:
        """The keys that the URL can match, longest first; of two of the same
        length, that with the longer host."""
        if not host:
            return []
        labels = host.split(".")
        hosts = [".".join(labels[i:]) for i in range(len(labels))]
        found = [(len(h) + n, len(h), h + path[:n]) for h in hosts for n in self.lengths if n <= len(path)]
        return [key for _, _, key in sorted(found, reverse=True)]

    def match(self, host: str, path: str) -> tuple[str | None, str | None]:
        """The rule's key and verdict; nulls if none fits."""
        return next(((key, verdict) for key in self.keys(host, path)
                     for verdict, cascade in self.cascades.items() if key in cascade), (None, None))


def build_matcher(pages: DataFrame, rules: list[Rule], url: str = "url") -> RuleMatcher:
    """A matcher that is exact for every URL of ``pages``.

    One pass over the URLs finds the keys that pass a first level.  About as
    many as there are rules come back to the driver, where the rules lie too.
    """
    parts = pages.select(host(F.col(url)).alias("host"), path(F.col(url)).alias("path"))
    labels = parts.agg(F.sum(F.size(F.split("host", r"\.")))).first()[0] or 0
    matcher = RuleMatcher(rules, labels * len({len(r.path) for r in rules}))
    shared = pages.sparkSession.sparkContext.broadcast(matcher)

    def passing(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys = {k for h, p in zip(batch["host"], batch["path"]) for k in shared.value.keys(h, p)}
            for verdict, cascade in shared.value.cascades.items():
                if passed := [k for k in keys if k in cascade]:
                    yield pd.DataFrame({"key": passed, "verdict": verdict})

    found: dict[str, set[str]] = {verdict: set() for verdict in matcher.cascades}
    for row in parts.mapInPandas(passing, "key string, verdict string").distinct().toLocalIterator():
        found[row["verdict"]].add(row["key"])
    for verdict, cascade in matcher.cascades.items():
        listed = {r.host + r.path for r in rules if r.verdict == verdict}
        cascade.complete(listed, found[verdict] - listed)
    return matcher


def judge_urls(pages: DataFrame, rules: list[Rule], url: str = "url") -> DataFrame:
    """``pages`` with columns ``host``, ``path``, ``rule`` (the longest that
    fits, or null) and ``verdict`` (allow or block).

    A URL that no rule lists is allowed; so is one that is null or has no
    ``://``, whose host and path are empty.  Columns of those names that
    ``pages`` already has are replaced.  The filters grow with the rules, which
    the caller holds in memory, and not with the pages.
    """
    shared = pages.sparkSession.sparkContext.broadcast(build_matcher(pages, rules, url))

    @F.pandas_udf("rule string, verdict string")
    def judge(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.match(h, p) for h, p in zip(hosts, paths)], columns=["rule", "verdict"],
                            dtype=object)

    places = {"host": host(F.col(url)), "path": path(F.col(url))}
    return (pages.withColumns(places).withColumn("rule", judge("host", "path"))
            .withColumns({"verdict": F.coalesce("rule.verdict", F.lit("allow")), "rule": F.col("rule.rule")}))
