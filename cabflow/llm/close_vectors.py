"""All pairs of vectors above a cosine, by pigeonhole over blocks.

Vectors of length one whose cosine is at least ``c`` lie within
``d = sqrt(2 - 2 c)`` of each other.  They are rotated at random and split into
blocks of a few dimensions.  If two are that close, then in some block they are
at most ``d`` times the root of the block's share of the dimensions apart.  Each
block is therefore searched for pairs within that budget: every vector is listed
in its cell of a grid and looks for others in all cells that its budget
touches.  The union of what the blocks find is verified exactly.

Crowds of near copies would make a pair of every two of them.  Vectors are
therefore first gathered in balls, most of which hold one vector.  The search
runs over the balls' centres with a budget wider by both radii, so no pair is
lost, and the vectors of two balls that may touch are compared in one go.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow.llm.components import connected_components
from cabflow.session import run_dir
from cabflow.sources.sinks import materialize

BLOCK = 8                   # dimensions searched together
CROWD = 8                   # fewest vectors gathered in a ball
CHUNK = 2048                # vectors that balls are made from at a time
CELL = 1024                 # vectors of a label in one cell of the grid, about
GRID = 6                    # most dimensions of the grid
SLACK = 1e-5                # for rounding: makes the search wider, never narrower


@lru_cache(maxsize=4)
def rotation(size: int) -> np.ndarray:
    """A fixed random rotation for vectors of ``size`` components."""
    return np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))[0]


def units(packed: list[bytes], kind: str) -> np.ndarray:
    """Stored vectors of equal size, scaled to length one in double precision."""
    found = np.frombuffer(b"".join(packed), kind).astype(float).reshape(len(packed), -1)
    found /= np.abs(found).max(axis=1, keepdims=True)
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def _stored(vectors: DataFrame, kind: str) -> DataFrame:
    """Every row with its vector as bytes, their digest, and a value that is
    alike for close vectors; all null if the vector can't be compared."""
    def stored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for vector in batch["vector"]:
                plain = np.asarray([] if vector is None else vector, float)
                if not np.isfinite(plain).all() or not plain.any():
                    rows.append((None, None, None, None))
                    continue
                packed = (plain + 0.0).astype(kind).tobytes()
                rows.append((len(plain), hashlib.blake2b(packed, digest_size=16).digest(), packed,
                             float(units([packed], kind)[0] @ rotation(len(plain))[:, 0])))
            found = pd.DataFrame(rows, columns=["size", "print", "packed", "along"])
            yield pd.concat([batch[["id", "label"]], found.astype({"size": "Int32"})], axis=1)

    label = vectors.schema["label"].dataType.simpleString()
    return vectors.mapInPandas(stored, f"id long, label {label}, size int, print binary, packed binary, along double")


def gather(vectors: np.ndarray, reach: float) -> list[np.ndarray]:
    """Split vectors of length one into balls: crowds within ``reach`` of one
    of them, and single ones."""
    near = vectors @ vectors.T >= 1 - reach * reach / 2
    free, degree, balls = np.ones(len(vectors), bool), near.sum(axis=1), []
    while len(degree) and degree.max() >= CROWD:
        ball = np.flatnonzero(near[degree.argmax()] & free)
        balls.append(ball)
        free[ball] = False
        degree = (degree - near[:, ball].sum(axis=1)) * free
    return balls + [np.array([i]) for i in np.flatnonzero(free)]


def _balls(classes: DataFrame, reach: float, kind: str) -> DataFrame:
    """Balls of the vectors of each label and size.  Close vectors are brought
    together first, so that a crowd makes few balls."""
    def made(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for (label, size), alike in batch.groupby(["label", "size"]):
                for start in range(0, len(alike), CHUNK):
                    part = alike.iloc[start:start + CHUNK]
                    unit, rows = units(part["packed"].tolist(), kind), []
                    nodes, copies = part["node"].to_numpy(np.int64), part["copies"].to_numpy(np.int64)
                    for ball in gather(unit, reach):
                        centre = unit[ball].mean(axis=0)
                        radius = np.linalg.norm(unit[ball] - centre, axis=1).max() + SLACK if len(ball) > 1 else 0.0
                        rows.append((nodes[ball[0]], label, size, radius, centre.astype("<f4").tobytes(), nodes[ball].tobytes(),
                                     copies[ball].tobytes(), b"".join(part["packed"].iloc[ball])))
                    yield pd.DataFrame(rows, columns=["ball", "label", "size", "radius", "centre", "nodes", "copies", "packed"])

    label = classes.schema["label"].dataType.simpleString()
    ordered = classes.repartitionByRange("label", "size", "along").sortWithinPartitions("label", "size", "along")
    return ordered.mapInPandas(made, f"ball long, label {label}, size int, radius double, centre binary, nodes binary, "
                                     "copies binary, packed binary")


def _cells(balls: DataFrame, reach: float, grid: int, asking: bool) -> DataFrame:
    """Every ball's centre in every block, by cell: its own one, or, if it is
    ``asking``, all that may hold a ball no larger than itself within reach."""
    def dealt(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, alike in batch.groupby("size"):
                turned = np.stack([np.frombuffer(c, "<f4") for c in alike["centre"]]).astype(float) @ rotation(size)
                radius = alike["radius"].to_numpy()
                for block in range(0, size, BLOCK):
                    part = turned[:, block:block + BLOCK]
                    share = np.sqrt(part.shape[1] / size)
                    side = 2 * reach * share
                    wide = ((reach + 2 * radius) * share + SLACK) * asking
                    at, cell = np.arange(len(part)), np.zeros(len(part), np.int64)
                    for axis in range(min(grid, part.shape[1])):
                        low = np.floor((part[at, axis] - wide[at]) / side).astype(np.int64)
                        count = np.floor((part[at, axis] + wide[at]) / side).astype(np.int64) - low + 1
                        step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                        cell = np.repeat(cell * 1024 + low, count) + step
                        at = np.repeat(at, count)
                    rows = alike[["ball", "label", "size", "radius"]].iloc[at].assign(block=block, cell=cell, share=share)
                    for axis in range(BLOCK):
                        rows[f"c{axis}"] = part[at, axis].astype(np.float32) if axis < part.shape[1] else np.float32(0)
                    yield rows

    label = balls.schema["label"].dataType.simpleString()
    axes = ", ".join(f"c{axis} float" for axis in range(BLOCK))
    return balls.select("ball", "label", "size", "radius", "centre").mapInPandas(
        dealt, f"ball long, label {label}, size int, radius double, block int, cell long, share double, {axes}")


def _touching(balls: DataFrame, reach: float, grid: int) -> DataFrame:
    """Pairs of balls (``a``, ``b``) that may hold vectors within reach."""
    ask, own = _cells(balls, reach, grid, True).alias("p"), _cells(balls, reach, grid, False).alias("q")
    apart = sum((F.col(f"p.c{axis}") - F.col(f"q.c{axis}")).cast("double") ** 2 for axis in range(BLOCK))
    budget = (reach + F.col("p.radius") + F.col("q.radius")) * F.col("p.share") + SLACK
    larger = F.struct("p.radius", "p.ball") > F.struct("q.radius", "q.ball")
    found = ask.join(own, [F.col(f"p.{c}") == F.col(f"q.{c}") for c in ("label", "size", "block", "cell")]
                     + [larger, apart <= budget * budget]).select(F.col("p.ball").alias("a"), F.col("q.ball").alias("b")).distinct()

    @F.pandas_udf("boolean")
    def close(a: pd.Series, b: pd.Series, most: pd.Series) -> pd.Series:
        return pd.Series([np.linalg.norm(np.frombuffer(x, "<f4").astype(float) - np.frombuffer(y, "<f4")) <= m
                          for x, y, m in zip(a, b, most)], dtype=bool)

    centres = balls.select("ball", "centre", "radius")
    placed = (found.join(centres.toDF("a", "centre_a", "radius_a"), "a").join(centres.toDF("b", "centre_b", "radius_b"), "b"))
    return placed.where(close("centre_a", "centre_b", F.col("radius_a") + F.col("radius_b") + reach + SLACK)).select("a", "b")


def link(cosines: np.ndarray, least: float, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smallest node that each of ``left`` and ``right`` reaches through links
    between the two; nodes without a link reach themselves."""
    near = cosines >= least
    reached = [left.copy(), right.copy()]
    while True:
        new = [np.minimum(own, np.where(links, other, np.iinfo(np.int64).max).min(axis=1, initial=np.iinfo(np.int64).max))
               for own, other, links in ((reached[0], reached[1], near), (reached[1], reached[0], near.T))]
        if all((a == b).all() for a, b in zip(new, reached)):
            return tuple(reached)
        reached = new


def _links(balls: DataFrame, pairs: DataFrame, least: float, kind: str) -> DataFrame:
    """Compare the vectors of each pair of balls, and of each ball: a row for
    every linked ``node``, its number of ``links``, and a ``root`` it reaches."""
    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                same = row.packed_b is None
                left, copies = np.frombuffer(row.nodes_a, np.int64), np.frombuffer(row.copies_a, np.int64)
                right, others = (left, copies) if same else (np.frombuffer(row.nodes_b, np.int64),
                                                             np.frombuffer(row.copies_b, np.int64))
                unit = _unpack(row.packed_a, len(left), kind)
                cosines = unit @ (unit if same else _unpack(row.packed_b, len(right), kind)).T
                if same:
                    np.fill_diagonal(cosines, -2)
                near = cosines >= least
                sides = [(left, near @ others), (right, near.T @ copies)][:1 if same else 2]
                for (nodes, links), root in zip(sides, link(cosines, least, left, right)):
                    yield pd.DataFrame({"node": nodes, "links": links, "root": root})[links > 0]

    held = balls.select("ball", "nodes", "copies", "packed")
    a, b = (held.toDF(s, f"nodes_{s}", f"copies_{s}", f"packed_{s}") for s in "ab")
    crowds = a.where(F.octet_length("nodes_a") > 8).withColumn("b", F.lit(None).cast("long"))
    alone = crowds.select("a", "nodes_a", "copies_a", "packed_a", *[F.lit(None).cast("binary").alias(f"{c}_b")
                                                                     for c in ("nodes", "copies", "packed")])
    both = pairs.join(a, "a").join(b, "b").select(*alone.columns)
    return both.union(alone).mapInPandas(compared, "node long, links long, root long")


def _unpack(packed: bytes, rows: int, kind: str) -> np.ndarray:
    size = len(packed) // rows
    return units([packed[i:i + size] for i in range(0, len(packed), size)], kind)


def near_copies(spark: SparkSession, vectors: DataFrame, cosine: float = 0.98, key: str = "vec_id",
                vector: str = "embedding", label: str = "label") -> DataFrame:
    """Link all vectors of one label whose cosine is at least ``cosine``: each
    row's key, ``n_links`` (vectors it is linked to), ``component_id`` (smallest
    key that links lead to, its own included) and ``kept`` (its key is that one).

    Vectors that are null, empty or zero or hold a null or non-finite component
    link with nothing, nor do those without a label or a key; they are kept.
    Vectors of different sizes are never compared.  Every row counts as a vector
    of its own, even if its key or its vector occurs before.
    """
    folder, reach = run_dir(spark, "close-vectors"), float(np.sqrt(2 - 2 * cosine))
    named = vectors.select(F.col(key).cast("long").alias("id"), F.col(label).alias("label"), F.col(vector).alias("vector"))
    element = named.schema["vector"].dataType.elementType
    kind = "<f4" if isinstance(element, T.FloatType) else "<f8"
    rows = materialize(spark, _stored(named, kind), f"{folder}/rows")
    # Equal vectors are one from here on.
    classes = (rows.where("id IS NOT NULL AND label IS NOT NULL AND size IS NOT NULL").groupBy("label", "print")
               .agg(F.min("id").alias("least"), F.count("*").alias("copies"), F.first("size").alias("size"),
                    F.first("along").alias("along"), F.first("packed").alias("packed"))
               .withColumn("node", F.monotonically_increasing_id()))
    classes = materialize(spark, classes, f"{folder}/classes")
    balls = materialize(spark, _balls(classes, reach, kind), f"{folder}/balls")
    most = balls.groupBy("label", "size").count().agg(F.max("count")).first()[0] or 0
    grid = 1
    # A budget to each side halves the cells that are worth telling apart.
    while grid < GRID and most * 0.3 ** grid > CELL:
        grid += 1
    pairs = materialize(spark, _touching(balls, reach, grid), f"{folder}/pairs")
    links = materialize(spark, _links(balls, pairs, cosine, kind), f"{folder}/links")
    roots = connected_components(spark, links.select("node", "root"))
    known = (classes.select("node", "label", "print", "copies", "least")
             .join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left").join(roots, "node", "left")
             .withColumn("root", F.coalesce("root", "node")))
    firsts = known.groupBy("root").agg(F.min("least").alias("component_id"))
    known = known.join(firsts, "root").select(
        "label", "print", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "component_id")
    found = rows.select("id", F.when(F.col("id").isNotNull(), F.col("label")).alias("label"), "print").join(
        known, ["label", "print"], "left")
    component = F.coalesce("component_id", "id")
    return found.select(F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                        component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))
