"""Fare feed transforms: latest fare per ride, time cuts and tip reports.

The feed carries repeats and later corrections, so reports first reduce it
to the latest-arriving fare of each ride (one map-side-combined hash
aggregation), then group.  Groupings by driver use partial aggregation, so a
driver with a large share of all fares is summed map-side before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cabflow.functions.text import fare_line
from cabflow.functions.time import hour_start
from cabflow.schemas import FARE_COLUMNS


def latest_fares(fares: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One fare per ride: the row with the greatest ``ingest_time``, with
    ``ride_id`` and ``columns`` (default: all others), which alone are read and
    shuffled.  Rows that tie are ordered by their content.

    Keeps the grouping column as ``ride_id``, so later joins on the ride
    reuse this aggregation's partitioning instead of shuffling again.
    """
    rest = columns or [c for c in FARE_COLUMNS if c != "ride_id"]
    order = F.struct("ingest_time", F.xxhash64(*rest))
    return (fares.groupBy("ride_id").agg(F.max_by(F.struct(*rest), order).alias("f"))
            .select("ride_id", *[F.col(f"f.{c}").alias(c) for c in rest]))


def merge_latest_fares(current: DataFrame | None, fares: DataFrame) -> DataFrame:
    """Upsert fares into a table keyed by ride: a later-arriving fare wins.

    Applying the same input again, or in batches in any order, gives the same
    table, because the merge keeps the greatest ``ingest_time`` per ride.
    """
    both = fares if current is None else current.select(*FARE_COLUMNS).unionByName(fares.select(*FARE_COLUMNS))
    return latest_fares(both)


def merge_fare_history(current: DataFrame | None, fares: DataFrame) -> DataFrame:
    """Add fares to the history of each ride's fare.

    A row holds from ``valid_from``, its arrival, until ``valid_to``, the arrival
    of the next different fare (null for the one in force).  Arrivals that
    changed nothing are kept with ``changed`` false, as an earlier one that comes
    in a later batch may yet set them apart; so batches in any order, or given
    twice, lead to the same table.
    """
    rest = [c for c in FARE_COLUMNS if c not in ("ride_id", "ingest_time")]
    arrived = fares.select("ride_id", F.col("ingest_time").alias("valid_from"), *rest)
    if current is not None:
        arrived = arrived.unionByName(current.select(*arrived.columns))
    # Different rows of one moment can't follow each other; the greatest counts.
    arrived = arrived.groupBy("ride_id", "valid_from").agg(F.max(F.struct(*rest)).alias("fare"))
    ride = Window.partitionBy("ride_id")
    changed = ~F.col("fare").eqNullSafe(F.lag("fare").over(ride.orderBy("valid_from")))
    later = ride.orderBy(F.desc("valid_from")).rowsBetween(Window.unboundedPreceding, -1)
    return (arrived.withColumn("changed", changed)
            .withColumn("valid_to", F.min(F.when(F.col("changed"), F.col("valid_from"))).over(later))
            .select("ride_id", "valid_from", "valid_to", "fare.*", "changed"))


def fares_within(fares: DataFrame, origin: dt.datetime, duration: dt.timedelta) -> DataFrame:
    """Fares that started before ``origin + duration`` (limit excluded).

    The bound is a literal, so it reaches the Parquet scan and skips row
    groups that start later.
    """
    limit = origin + duration
    return fares.where(F.col("start_time") < F.lit(limit))


def fare_lines(fares: DataFrame) -> DataFrame:
    """Each fare as ``ride_id`` and one comma-separated ``line``."""
    return fares.select("ride_id", fare_line().alias("line"))


def usable_money():
    """Predicate: tip, tolls and total are all present and not NaN."""
    cond = None
    for c in ("tip", "tolls", "total_fare"):
        ok = F.col(c).isNotNull() & ~F.isnan(F.col(c))
        cond = ok if cond is None else cond & ok
    return F.coalesce(cond, F.lit(False))


def driver_hourly_tips(fares: DataFrame) -> DataFrame:
    """Each driver's fare count and tip sum per UTC hour of ride start."""
    f = latest_fares(fares, ["driver_id", "start_time", "tip"])
    return (f.groupBy("driver_id", hour_start("start_time").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("fares"), F.sum(F.col("tip").cast("double")).alias("total_tips")))


def hourly_top_tipper(driver_hours: DataFrame) -> DataFrame:
    """Per hour, the driver with the largest tip sum (smallest id on a tie).

    ``driver_hours`` holds ``hour_start, driver_id, total_tips``.  The choice
    is a ``max`` over a struct, which combines map-side.
    """
    best = F.max(F.struct(F.col("total_tips"), (-F.col("driver_id")).alias("neg_driver")))
    return (driver_hours.where(F.col("total_tips").isNotNull())
            .groupBy("hour_start").agg(best.alias("b"))
            .select("hour_start", (-F.col("b.neg_driver")).alias("driver_id"), F.col("b.total_tips").alias("total_tips")))


def hourly_tips(fares: DataFrame) -> DataFrame:
    """For each hour, the driver who earned the most tips."""
    return hourly_top_tipper(driver_hourly_tips(fares))


def normalized_payment_type():
    """Payment type trimmed of spaces and upper-cased; null stays null."""
    return F.upper(F.trim(F.col("payment_type")))


def tips_by_payment_type(fares: DataFrame) -> DataFrame:
    """Fare count, tip sum and mean tip per normalised payment type."""
    f = latest_fares(fares, ["payment_type", "tip"])
    tip = F.col("tip").cast("double")
    return (f.groupBy(normalized_payment_type().alias("payment_type"))
            .agg(F.count(F.lit(1)).alias("fares"), F.sum(tip).alias("total_tips"), F.avg(tip).alias("avg_tip")))
