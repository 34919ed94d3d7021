"""Connected components of a graph too large for one machine.

Alternates the large-star and small-star steps (Kiveris et al., "Connected
components in MapReduce and beyond", 2014): each links a node's neighbours to
the smallest of them, until every component is a star around its smallest
node.  Both steps are aggregations and joins, so a node with very many
neighbours is combined before the shuffle and split by adaptive execution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.session import run_dir
from cabflow.sources.sinks import materialize


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its smallest neighbour."""
    both = edges.select("a", "b").union(edges.select("b", "a")).toDF("a", "b")
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return least.select("a", F.col("m").alias("b")).union(moved)


def _state(edges: DataFrame) -> tuple:
    """Size and checksum of a set of edges."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.col("b").cast("decimal(38,0)"))).first())


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges`` (two long columns, any
    names), where ``root`` is the smallest node of its component.

    Self-loops, repeated edges and both directions are allowed; rows with a
    null end are ignored.  Each round is written to the shared folder, which
    cuts the lineage.  No edges give an empty table.
    """
    folder = run_dir(spark, "components")
    edges = edges.toDF("a", "b").where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = materialize(spark, edges.distinct(), f"{folder}/0")
    before, turn = _state(edges), 0
    while before[0]:
        turn += 1
        star = _small_star(_large_star(edges).distinct()).distinct()
        edges = materialize(spark, star, f"{folder}/{turn}")
        after = _state(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("root"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
