"""Writers: text lines, Parquet tables, and key-based upserts.

Every writer targets a folder given by the caller.  Batch writes are
all-or-nothing per job through Spark's commit protocol; streaming writes go
through the file sink, whose log in the checkpoint makes restarts neither
lose nor repeat output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.session import run_dir
from cabflow.sources.tables import is_folder


def write_lines(df: DataFrame, line_col: str, path: str, mode: str = "errorifexists") -> None:
    """Write one text line per row from column ``line_col``."""
    df.select(F.col(line_col).alias("value")).write.mode(mode).text(path)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as a Parquet table."""
    df.write.mode(mode).parquet(path)


def write_clustered(df: DataFrame, path: str, partition: str, place: Column, files: int | None = None) -> None:
    """Write ``df`` partitioned by ``partition`` and, within it, in files of rows
    whose ``place`` is alike.  Queries for a few places then skip most files.

    Partitions that ``df`` has rows of are replaced, others stay, so writing the
    same rows again changes nothing.  ``files`` bounds the number of files written
    at a time (default: the session's shuffle partitions).
    """
    order = [F.col(partition), place]
    spread = df.repartitionByRange(files, *order) if files else df.repartitionByRange(*order)
    (spread.sortWithinPartitions(*order).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition).parquet(path))


def materialize(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` once and return a reader of what was written.

    Cuts lineage: later actions (and any text export) read the stored rows
    instead of recomputing the plan, and a lost executor costs only a
    re-read, not a recomputation.
    """
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def merge_table(spark: SparkSession, path: str, key: str, fresh: DataFrame,
                merge: Callable[[DataFrame | None, DataFrame], DataFrame], slots: int = 64) -> DataFrame:
    """Merge rows into the table at ``path`` and return it.

    The table is partitioned by ``slots`` hash values of ``key``; only the
    partitions that ``fresh`` has keys of are read and rewritten.  ``merge``
    gets their current rows (None for a new table) and ``fresh``.  The merged
    rows are written to the shared folder first, as a table can't be read while
    it is replaced.  Choose ``slots`` when the table is first written, so that a
    partition stays within some gigabytes.
    """
    slot = F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")
    current = None
    if is_folder(spark, path):
        touched = [r[0] for r in fresh.select(slot).distinct().collect()]
        current = spark.read.parquet(path).where(F.col("slot").isin(touched)).drop("slot")
    merged = merge(current, fresh).withColumn("slot", slot)
    staged = materialize(spark, merged, f"{run_dir(spark, 'merge')}/rows")
    (staged.hint("rebalance", "slot").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("slot").parquet(path))
    return spark.read.schema(staged.schema).parquet(path).drop("slot")
