"""Row-level transforms of the ride event feed.

All of these are narrow (no shuffle) except ``dedupe`` and ``order_events``;
they work unchanged on streaming DataFrames where Spark allows it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.functions import geo
from cabflow.functions.geo import CITY, Grid
from cabflow.functions.text import ride_line
from cabflow.schemas import RIDE_COLUMNS
from cabflow.session import shared_dir


def both_ends_in_box(grid: Grid = CITY):
    """Predicate: a ride's start and end points both lie in the box (never null)."""
    return geo.in_box("start_lon", "start_lat", grid) & geo.in_box("end_lon", "end_lat", grid)


def cleanse(rides: DataFrame, grid: Grid = CITY) -> DataFrame:
    """Keep ride events (START and END alike) with both endpoints in the box.

    The longitude and latitude ranges reach the Parquet scan as pushed
    filters, so row groups wholly outside the box are skipped.
    """
    return rides.where(geo.box_predicate("start_lon", "start_lat", grid)
                       & geo.box_predicate("end_lon", "end_lat", grid))


def with_ride_line(rides: DataFrame) -> DataFrame:
    """Add ``line``: the event as one comma-separated text line."""
    return rides.withColumn("line", ride_line())


def geofence(rides: DataFrame, grid: Grid = CITY) -> DataFrame:
    """Keep events whose own location lies in the box; the other end is free."""
    start = F.col("is_start") & geo.box_predicate("start_lon", "start_lat", grid)
    end = ~F.col("is_start") & geo.box_predicate("end_lon", "end_lat", grid)
    return rides.where(start | end)


def start_events(rides: DataFrame) -> DataFrame:
    """Keep START events."""
    return rides.where(F.col("is_start"))


def with_cells(rides: DataFrame, grid: Grid = CITY) -> DataFrame:
    """Add ``start_cell`` and ``end_cell`` (no range check, null for unusable points)."""
    return rides.withColumns({
        "start_cell": geo.cell_of("start_lon", "start_lat", grid),
        "end_cell": geo.cell_of("end_lon", "end_lat", grid),
    })


def enrich(rides: DataFrame, grid: Grid = CITY) -> DataFrame:
    """Cleanse to the box, then add the start and end grid cells."""
    return with_cells(cleanse(rides, grid), grid)


def assign_cells(rides: DataFrame, grid: Grid = CITY) -> DataFrame:
    """Index every event by its start and end cells, without cleansing."""
    return with_cells(rides, grid).select("ride_id", "is_start", "event_time", "start_cell", "end_cell")


def usable_coordinates():
    """Predicate: all four coordinates are non-null and not NaN."""
    return geo.usable_point("start_lon", "start_lat") & geo.usable_point("end_lon", "end_lat")


def dedupe(rides: DataFrame) -> DataFrame:
    """Drop exact repeated rows (all columns compared; nulls and NaNs equal).

    A hash aggregate over all columns with map-side combining, so a heavily
    repeated row is collapsed before the shuffle.
    """
    return rides.dropDuplicates()


def order_events(spark: SparkSession, rides: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Sort events by time, START before END on a tie, then ride id and
    arrival; add the 1-based position ``pos``.

    The sort is a range-partitioned distributed sort.  Positions come from
    per-partition row counts (one small row per partition reaches the
    driver) plus each row's index inside its partition, so no single task
    ever holds the whole table.  The sorted data is checkpointed to the
    shared folder first so both passes see identical partitions.
    """
    # Rows equal in all four keys may come in either order; a per-row salt
    # as the last key lets the range partitioner split a large group of
    # such rows (exact copies, say) across partitions.
    salted = rides.withColumn("_salt", F.xxhash64(F.monotonically_increasing_id(), F.spark_partition_id()))
    order = [F.col("event_time").asc(), F.col("is_start").desc(), F.col("ride_id").asc(),
             F.col("ingest_time").asc(), F.col("_salt").asc()]
    ranged = (salted.repartitionByRange(num_partitions, *order) if num_partitions
              else salted.repartitionByRange(*order))
    sorted_df = ranged.sortWithinPartitions(*order)
    shared_dir(spark)  # checkpoint() below needs the shared folder
    tagged = sorted_df.withColumns({
        "_part": F.spark_partition_id(),
        "_idx": F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)),
    }).checkpoint(eager=True)
    offsets, running = [], 0
    for row in tagged.groupBy("_part").count().orderBy("_part").collect():
        offsets.append((row["_part"], running))
        running += row["count"]
    # One row per partition, so the table is small enough to broadcast.
    table = spark.createDataFrame(offsets, "_part int, _before long")
    return tagged.join(F.broadcast(table), "_part").select(
        *RIDE_COLUMNS, (F.col("_before") + F.col("_idx") + F.lit(1)).cast("long").alias("pos"))


def latest_events(rides: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ride with its latest-arriving START (``s``) and END (``e``).

    ``columns`` names the fields that both structs carry (default: all); only
    these are read and shuffled.  One aggregation on ``ride_id`` combines
    map-side.  Of rows that tie on ``ingest_time`` the latest in event time
    wins.  Either struct is null when that event is missing.
    """
    row = F.struct(*(columns or RIDE_COLUMNS))
    order = F.struct("ingest_time", "event_time")
    return rides.groupBy("ride_id").agg(
        F.max_by(F.when(F.col("is_start"), row), F.when(F.col("is_start"), order)).alias("s"),
        F.max_by(F.when(~F.col("is_start"), row), F.when(~F.col("is_start"), order)).alias("e"),
    )


def latest_starts(rides: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The latest-arriving START row of each ride: ``ride_id`` and ``columns``
    (default: all others), which alone are read and shuffled.

    The grouping column itself is kept as ``ride_id`` so the result stays
    known to be hash-partitioned by ride: joins on ``ride_id`` that follow
    need no further shuffle.
    """
    rest = columns or [c for c in RIDE_COLUMNS if c != "ride_id"]
    return (start_events(rides).groupBy("ride_id")
            .agg(F.max_by(F.struct(*rest), F.col("ingest_time")).alias("s"))
            .select("ride_id", *[F.col(f"s.{c}").alias(c) for c in rest]))


def sample_locations(starts: DataFrame, seed: int, grid: Grid = CITY) -> DataFrame:
    """Give each row a repeatable uniform random point in the box.

    The point depends only on the seed and the row's own fields, so the
    result does not change with partitioning or retries.
    """
    lon, lat = geo.sample_point(seed, ["ride_id", "is_start", "event_time", "ingest_time",
                                       "passenger_cnt", "driver_id"], grid)
    return starts.select("ride_id", "event_time", lon.alias("sample_lon"), lat.alias("sample_lat"))
