"""Cell flow network: PageRank over trips from pick-up cell to drop-off cell.

Edges (one per distinct cell pair, weighted by ride count) stay distributed.
The rank vector has one entry per cell, bounded by the grid size, so it is
broadcast into each iteration's join; lineage is cut by checkpointing the
ranks to the shared folder after every iteration, so plans stay small and a
lost executor never forces a replay of the iteration history.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cabflow.functions import geo
from cabflow.functions.geo import CITY, Grid
from cabflow.operators.rides import cleanse, latest_starts
from cabflow.session import shared_dir


def cell_flow_edges(rides: DataFrame, grid: Grid = CITY) -> DataFrame:
    """Weighted edges ``src -> dst`` between start and end cells of cleansed
    trips (one trip per ride, its latest-arriving START); self-loops kept."""
    trips = latest_starts(cleanse(rides, grid), ["start_lon", "start_lat", "end_lon", "end_lat"])
    return (trips.select(geo.cell_of("start_lon", "start_lat", grid).alias("src"),
                         geo.cell_of("end_lon", "end_lat", grid).alias("dst"))
            .groupBy("src", "dst").agg(F.count(F.lit(1)).cast("double").alias("w")))


def pagerank(spark: SparkSession, edges: DataFrame, damping: float = 0.85, tol: float = 1e-10,
             max_iter: int = 1000, partitions: int | None = None) -> DataFrame:
    """PageRank of a weighted directed graph given as ``src, dst, w``.

    ``rank(v) = (1-d)/N + d * (sum_u rank(u) w(u,v)/out(u) + dangling/N)``,
    iterated from the uniform vector until the L1 change is below ``tol``.
    Nodes without out-edges spread their rank evenly.  Returns ``node, rank``.

    The transition table is built once, partitioned by destination and kept
    in memory.  Each iteration is one job: the rank vector (one row per
    node; for the cell network at most the grid's size) is broadcast, joined
    map-side to the transitions, summed per destination and joined to the node table.  The new vector is checkpointed to the
    shared folder, which keeps plans small and makes a lost executor cost
    one iteration at most; its L1 change and dangling mass are gathered with
    ``observe`` in the same job.
    """
    shared_dir(spark)  # checkpoints below go to the shared folder
    edges = edges.checkpoint(eager=True)
    # Partition counts follow the data, not the session default: about two
    # million transitions and half a million nodes per partition keep every
    # iteration's task count proportional to the work.
    parts = partitions or max(1, -(-edges.count() // 2_000_000))
    out_w = edges.groupBy("src").agg(F.sum("w").alias("out_w"))
    trans = (edges.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("p"))
             .repartition(parts, "dst").persist(StorageLevel.MEMORY_AND_DISK))
    has_out = out_w.select(F.col("src").alias("node"), F.lit(True).alias("has_out"))
    nodes = (edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node")))
             .distinct().join(has_out, "node", "left")
             .select("node", F.coalesce("has_out", F.lit(False)).alias("has_out"))
             .checkpoint(eager=True))
    n = nodes.count()
    if n == 0:
        trans.unpersist()
        return nodes.select("node", F.lit(0.0).alias("rank"))
    vector_parts = max(1, -(-n // 500_000))
    nodes = nodes.coalesce(vector_parts)
    ranks = nodes.select("node", "has_out", F.lit(1.0 / n).alias("rank"))
    dangling = nodes.where(~F.col("has_out")).count() / n
    for _ in range(max_iter):
        vector = F.broadcast(ranks.select(F.col("node").alias("src"), F.col("rank").alias("r")))
        contrib = (trans.join(vector, "src")
                   .groupBy("dst").agg(F.sum(F.col("r") * F.col("p")).alias("inflow")))
        base = (1.0 - damping) / n + damping * dangling / n
        new_rank = F.lit(base) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))
        stats = Observation()
        ranks = (ranks.join(contrib, ranks["node"] == contrib["dst"], "left")
                 .select("node", "has_out", new_rank.alias("rank"), F.col("rank").alias("old"))
                 .observe(stats, F.sum(F.abs(F.col("rank") - F.col("old"))).alias("change"),
                          F.sum(F.when(~F.col("has_out"), F.col("rank"))).alias("dangling"))
                 .select("node", "has_out", "rank")
                 .coalesce(vector_parts)
                 .checkpoint(eager=True))
        measured = stats.get
        dangling = measured.get("dangling") or 0.0
        if measured.get("change") is not None and measured["change"] < tol:
            break
    trans.unpersist()
    return ranks.select("node", "rank")


def cell_flow_rank(spark: SparkSession, rides: DataFrame, grid: Grid = CITY, **kwargs) -> DataFrame:
    """PageRank of grid cells in the network of cleansed trips."""
    ranks = pagerank(spark, cell_flow_edges(rides, grid), **kwargs)
    return ranks.select(F.col("node").cast("int").alias("cell"), F.col("rank").cast("double").alias("rank"))
