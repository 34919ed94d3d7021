"""Nearest vectors by collision counting over sorted projections.

Every vector is projected on the same random lines, and each line's values
are kept sorted.  A query widens a window around its own value on every line;
doubling the width stands for rehashing with wider buckets, so nothing is
stored again.  A vector that falls into the windows of enough lines is a
candidate, and its true distance is computed.  The search of a query ends when
as many candidates as it wants are nearer than the windows' reach, or when
everything has been looked at.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LINES = 48                  # random projections
ENOUGH = 0.6                # share of lines on which a candidate must collide
WIDEN = 1.4                 # growth of the windows from one round to the next
SHARD = 1 << 16             # vectors whose projections are sorted together
QUERY_BLOCK = 1 << 16       # queries sent to the tasks at a time


def usable(vectors: pd.Series) -> np.ndarray:
    """Which vectors can be compared: not null, not zero, and without null or
    non-finite components."""
    return np.fromiter((v is not None and len(v) > 0 and bool(np.isfinite(a := np.asarray(v, float)).all()) and
                        bool(a.any()) for v in vectors), bool, len(vectors))


class SortedProjections:
    """A set of vectors of one length with their sorted projections."""

    def __init__(self, keys: np.ndarray, vectors: np.ndarray, seed: int = 1):
        order = np.argsort(keys, kind="stable")
        self.keys, self.vectors = keys[order], vectors[order]
        self.lines = np.random.default_rng(seed).standard_normal((vectors.shape[1], LINES))
        projected = (self.vectors @ self.lines).T
        self.order = np.argsort(projected, axis=1, kind="stable")
        self.values = np.take_along_axis(projected, self.order, axis=1)
        spread = np.median(np.abs(projected - np.median(projected, axis=1)[:, None]))
        self.first_width = max(float(spread) / 4, 1e-12)

    def nearest(self, key: int, query: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Keys and distances of up to ``count`` near vectors other than
        ``key``, nearest first and ties by key."""
        centre = query @ self.lines
        collisions = np.zeros(len(self.keys), np.uint8)
        low = np.array([np.searchsorted(v, c) for v, c in zip(self.values, centre)])
        high = low.copy()
        distance = np.full(len(self.keys), np.inf)
        needed, width = int(np.ceil(ENOUGH * LINES)), self.first_width
        own = self.keys == key
        while True:
            for line in range(LINES):
                left = np.searchsorted(self.values[line], centre[line] - width)
                right = np.searchsorted(self.values[line], centre[line] + width, side="right")
                collisions[self.order[line, left:low[line]]] += 1
                collisions[self.order[line, high[line]:right]] += 1
                low[line], high[line] = min(left, low[line]), max(right, high[line])
            new = np.flatnonzero((collisions >= needed) & np.isinf(distance) & ~own)
            distance[new] = np.sqrt(((self.vectors[new] - query) ** 2).sum(axis=1))
            # On a random line a vector at distance r lies within r of the
            # query two times out of three, so it has collided on enough of them.
            complete = low.max() == 0 and high.min() == len(self.keys)
            if complete or np.count_nonzero(distance <= width) >= count:
                best = np.argsort(distance, kind="stable")[:count]
                best = best[np.isfinite(distance[best])]
                return self.keys[best], distance[best]
            width *= WIDEN


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, count: int = 10, key: str = "vec_id",
                       vector: str = "embedding") -> DataFrame:
    """The ``count`` nearest vectors found for every query, by Euclidean
    distance: ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``.

    A query is not its own neighbour; equal distances go to the smaller key.
    Vectors that are null, zero or hold a null or non-finite component take no
    part on either side, and vectors of different lengths are never compared.

    Queries are sent to the tasks in blocks of ``QUERY_BLOCK``; each block
    reads all vectors once.  A task sorts the projections of up to ``SHARD``
    vectors at a time and returns each query's nearest among them.
    """
    spark = vectors.sparkSession
    asked = queries.select(F.col(key).cast("long").alias("key"), F.col(vector).alias("vector"))
    rows = vectors.select(F.col(key).cast("long").alias("key"), F.col(vector).alias("vector"))
    blocks = 1 + asked.count() // QUERY_BLOCK

    def search(wanted) -> object:
        def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for keys, block in _by_length(batches):
                index = SortedProjections(keys, block)
                for query, asked_for in wanted.value:
                    if len(asked_for) == block.shape[1]:
                        near, distance = index.nearest(query, asked_for, count)
                        if len(near):
                            yield pd.DataFrame({"query_id": query, "vec_id": near, "score": distance})
        return found

    parts = []
    for block in range(blocks):
        chosen = asked.where(F.pmod(F.xxhash64("key"), F.lit(blocks)) == block).toPandas()
        chosen = chosen[usable(chosen["vector"])]
        shared = spark.sparkContext.broadcast(
            [(int(k), np.asarray(v, float)) for k, v in zip(chosen["key"], chosen["vector"])])
        parts.append(rows.mapInPandas(search(shared), "query_id long, vec_id long, score double"))
    found = parts[0]
    for part in parts[1:]:
        found = found.union(part)
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))


def _by_length(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Usable vectors in arrays of one length and up to ``SHARD`` rows."""
    held: dict[int, tuple[list, list]] = {}
    for batch in batches:
        batch = batch[usable(batch["vector"]) & batch["key"].notna().to_numpy()]
        for key, vector in zip(batch["key"], batch["vector"]):
            keys, rows = held.setdefault(len(vector), ([], []))
            keys.append(key)
            rows.append(vector)
            if len(keys) == SHARD:
                yield np.array(keys, np.int64), np.array(rows, float)
                del held[len(vector)]
    for keys, rows in held.values():
        yield np.array(keys, np.int64), np.array(rows, float)
