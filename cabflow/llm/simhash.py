"""Near-duplicates by SimHash over a positional byte index.

A fingerprint is eight bytes at eight positions.  Two fingerprints that differ
in at most ``d`` bits differ in at most ``d`` bytes, so they share at least
``8 - d`` positional bytes.  Tallying every pair that shares a single byte
would touch a 256th of all pairs; the index therefore has one posting list for
each *set* of ``8 - d`` positions and the bytes found there.  A pair reaches
the guaranteed number of matches exactly if it meets in one of these lists,
and is then verified bit by bit.

Equal fingerprints are one entry of the index.  As a list fixes all but ``d``
bytes, it holds at most ``256 ** d`` entries however many documents there are.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.llm.components import connected_components
from cabflow.session import run_dir
from cabflow.sources.sinks import materialize

SEED = 42
PAIRWISE = 512              # longest list whose pairs are compared one by one
SHINGLES = 1 << 16          # shingles counted at a time


def fingerprint(text: str | None, words: int) -> int:
    """64-bit SimHash of a whole text, as a signed integer.

    Words are runs of anything but ASCII white space, with A-Z lower-cased.
    Each shingle of ``words`` words, repeats included, votes with its XXH64; a
    text with fewer words is one shingle.  Without any word it is zero.
    """
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return 0
    width = min(words, len(tokens))
    joined = b" ".join(tokens)
    lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths).tolist()
    ends = ends[width - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for i in range(0, len(ends), SHINGLES):
        hashed = [digest(joined[s:e], SEED) for s, e in zip(starts[i:], ends[i:i + SHINGLES])]
        octets = np.array(hashed, np.uint64).astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(ends)).tobytes(), "big", signed=True)


def fingerprints(text: Column, words: int) -> Column:
    """Fingerprint of a text column as a long."""
    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, words) for t in texts], dtype="int64")

    return hashed(text)


def _close(entries: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the pairs of sorted, distinct fingerprints in one list
    that differ in at most ``distance`` bits."""
    if len(entries) <= PAIRWISE:
        left, right = np.triu_indices(len(entries), 1)
        near = np.bitwise_count(entries[left] ^ entries[right]) <= distance
        return left[near], right[near]
    # A long list is searched for each entry's few possible neighbours
    # instead, so its cost grows with its length and not with its pairs.
    free = np.bitwise_or.reduce(entries ^ entries[0])
    bits = [np.uint64(1 << b) for b in range(64) if int(free) >> b & 1]
    found = []
    for flips in range(1, distance + 1):
        for chosen in combinations(bits, flips):
            other = entries ^ np.bitwise_or.reduce(chosen)
            at = np.minimum(np.searchsorted(entries, other), len(entries) - 1)
            hit = np.flatnonzero((entries[at] == other) & (entries < other))
            found.append((hit, at[hit]))
    return tuple(np.concatenate(side) for side in zip(*found))


def link_entries(entries: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that join the close fingerprints of one list: each entry to the
    smallest one it reaches, so there are fewer links than entries."""
    entries = np.unique(np.asarray(entries, np.int64).view(np.uint64))
    root = list(range(len(entries)))

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    for a, b in zip(*(side.tolist() for side in _close(entries, distance))):
        a, b = top(a), top(b)
        root[max(a, b)] = min(a, b)
    values = entries.view(np.int64).tolist()
    return [(values[i], values[top(i)]) for i in range(len(values)) if top(i) != i]


def close_fingerprints(prints: DataFrame, distance: int) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints (column
    ``fingerprint``) lying within ``distance`` bits of each other."""
    masks = [sum(255 << 8 * p for p in kept) for kept in combinations(range(8), 8 - distance)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    lists = F.array(*[F.struct(F.lit(i).cast("byte").alias("positions"),
                               F.col("fingerprint").bitwiseAND(F.lit(m)).alias("octets"))
                      for i, m in enumerate(signed)])
    postings = (prints.select("fingerprint", F.explode(lists).alias("list"))
                .groupBy("list.positions", "list.octets").agg(F.collect_list("fingerprint").alias("entries"))
                .where(F.size("entries") > 1))

    @F.pandas_udf("array<struct<a: long, b: long>>")
    def links(lists: pd.Series) -> pd.Series:
        return pd.Series([[{"a": a, "b": b} for a, b in link_entries(e, distance)] for e in lists])

    return postings.select(F.explode(links("entries")).alias("link")).select("link.a", "link.b").distinct()


def near_duplicates(spark: SparkSession, docs: DataFrame, key: str = "doc_id", text: str = "text",
                    words: int = 3, distance: int = 2) -> DataFrame:
    """One row per document: its key, ``fingerprint`` (long) and
    ``component_id``, the smallest key among the documents it is linked to,
    directly or through others.

    Documents link if their fingerprints differ in at most ``distance`` bits
    (0 to 3).  Texts that are null or have no word share the fingerprint zero
    and link like any other.  Repeated rows stay as they are.
    """
    if not 0 <= distance <= 3:
        raise ValueError("distance must be 0 to 3 bits")
    folder = run_dir(spark, "simhash")
    printed = docs.select(F.col(key).alias("key"), fingerprints(F.col(text), words).alias("fingerprint"))
    printed = materialize(spark, printed, f"{folder}/fingerprints")
    classes = printed.groupBy("fingerprint").agg(F.min("key").alias("least"))
    if distance:
        links = close_fingerprints(printed.select("fingerprint").distinct(), distance)
        linked = connected_components(spark, links).withColumnRenamed("node", "fingerprint")
        classes = classes.join(linked, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
        groups = classes.groupBy("root").agg(F.min("least").alias("component_id"))
        classes = classes.join(groups, "root")
    else:
        classes = classes.withColumnRenamed("least", "component_id")
    return (printed.join(classes.select("fingerprint", "component_id"), "fingerprint")
            .select(F.col("key").alias(key), "fingerprint", "component_id"))
