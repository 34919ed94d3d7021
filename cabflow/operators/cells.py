"""Grid-cell reports: pick-ups, distinct drivers, cell centres and routes.

Cell ids are bounded by the grid (about 100,000 cells in the city box), so
every per-cell result is small no matter how many rides feed it.  Counting
uses map-side combining; routes are expanded with built-in array functions
and ``explode``; only the established step-by-step walk runs in Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cabflow.functions import geo
from cabflow.functions.geo import CITY, Grid
from cabflow.functions.time import hour_start
from cabflow.functions.zones import Zone
from cabflow.operators.rides import cleanse, latest_starts, start_events, usable_coordinates
from cabflow.session import ship_package


def cleansed_starts(rides: DataFrame, grid: Grid = CITY) -> DataFrame:
    """START events with both endpoints in the box, plus their start cell."""
    return start_events(cleanse(rides, grid)).withColumn(
        "start_cell", geo.cell_of("start_lon", "start_lat", grid))


def pickups_per_cell(rides: DataFrame, grid: Grid = CITY) -> DataFrame:
    """Distinct rides picked up in each start cell (a repeated START counts once).

    Deduplicating ``(cell, ride)`` pairs first and then counting keeps both
    steps map-side combinable.
    """
    pairs = cleansed_starts(rides, grid).select(F.col("start_cell").alias("cell"), "ride_id").distinct()
    return pairs.groupBy("cell").agg(F.count(F.lit(1)).alias("pickups"))


def distinct_drivers_per_cell(rides: DataFrame, rsd: float = 0.01, grid: Grid = CITY) -> DataFrame:
    """HyperLogLog++ estimate of distinct drivers picking up in each cell."""
    return (cleansed_starts(rides, grid).groupBy(F.col("start_cell").alias("cell"))
            .agg(F.approx_count_distinct("driver_id", rsd).alias("drivers")))


def cell_centers(rides: DataFrame, grid: Grid = CITY) -> DataFrame:
    """Centre point of every cell where a cleansed ride starts."""
    cells = cleansed_starts(rides, grid).select(F.col("start_cell").alias("cell")).distinct()
    return cells.select("cell", geo.cell_center_lon("cell", grid).alias("center_lon"),
                        geo.cell_center_lat("cell", grid).alias("center_lat"))


def route_trips(rides: DataFrame, grid: Grid = CITY) -> DataFrame:
    """One trip per ride for routing: its latest-arriving cleansed START."""
    return latest_starts(cleanse(rides, grid), ["start_lon", "start_lat", "end_lon", "end_lat"])


def _explode_route(trips: DataFrame, route) -> DataFrame:
    return trips.select("ride_id", F.posexplode(route).alias("step", "cell")).select(
        "ride_id", F.col("step").cast("int").alias("step"), "cell")


def _route_columns(trips: DataFrame, grid: Grid = CITY) -> DataFrame:
    """One row per grid column crossed by each trip's corrected
    route: ``ride_id, sx, sy, dy, i, lo, hi``.

    The chain runs west to east from the endpoint with the smaller column.
    Column ``i`` (0..dx) covers rows ``lo..hi`` of the walk, with
    ``m = |dy| / (dx + 1e-8)``, ``lo = ceil((i - 0.5) m - 0.45)`` (0 for the
    first column) and ``hi = max(lo, floor((i + 0.5) m - 0.55) + 1)`` (``|dy|``
    for the last).  Plain expressions and ``explode``, all in generated code.
    """
    sx, sy, ex, ey = geo.walk_ends("start_lon", "start_lat", "end_lon", "end_lat", grid)
    t = trips.select("ride_id", sx.alias("sx"), sy.alias("sy"), (ex - sx).alias("dx"),
                                        (ey - sy).alias("dy"))
    m = F.abs("dy").cast("double") / (F.col("dx").cast("double") + F.lit(1e-8))
    cols = t.select("*", m.alias("m"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("dx").cast("long")))
                    .alias("i"))
    lo = F.when(F.col("i") == 0, F.lit(0)).otherwise(F.ceil((F.col("i") - 0.5) * F.col("m") - 0.45)).cast("long")
    cols = cols.withColumn("lo", lo)
    hi = F.when(F.col("i") == F.col("dx"), F.abs("dy")).otherwise(
        F.greatest(F.col("lo"), F.floor((F.col("i") + 0.5) * F.col("m") - 0.55).cast("long") + 1)).cast("long")
    return cols.withColumn("hi", hi).select("ride_id", "sx", "sy", "dy", "i", "lo", "hi")


def _cell(grid: Grid):
    return ((F.col("sx") + F.col("i")) + F.lit(grid.columns) * (F.col("sy") + F.signum("dy").cast("long")
                                                              * F.col("k"))).cast("int")


def route_cells_corrected(rides: DataFrame, grid: Grid = CITY) -> DataFrame:
    """Each cleansed trip expanded into its connected west-to-east chain of cells.

    Rows ``ride_id, step, cell``.  A step's number is the cell count of the
    earlier columns (a running sum per ride, computed on the partitioning the
    per-ride aggregation already produced, so no extra shuffle) plus its
    offset inside its column.
    """
    cols = _route_columns(route_trips(rides, grid), grid)
    before = Window.partitionBy("ride_id").orderBy("i").rowsBetween(Window.unboundedPreceding, -1)
    cols = cols.withColumn("offset", F.coalesce(F.sum(F.col("hi") - F.col("lo") + 1).over(before), F.lit(0)))
    cells = cols.select("ride_id", "sx", "sy", "dy", "i", "lo", "offset",
                        F.explode(F.sequence("lo", "hi")).alias("k"))
    return cells.select("ride_id", (F.col("offset") + F.col("k") - F.col("lo")).cast("int").alias("step"),
                        _cell(grid).alias("cell"))


def route_cells(rides: DataFrame, grid: Grid = CITY) -> DataFrame:
    """Each cleansed trip expanded into the cells of the established
    step-by-step walk, including its cell-skipping fault on falling rows."""
    ship_package(rides.sparkSession)  # the walk runs in Python workers
    route = geo.route_cells_walk("start_lon", "start_lat", "end_lon", "end_lat", grid)
    return _explode_route(route_trips(rides, grid), route)


def route_cell_traffic(rides: DataFrame, grid: Grid = CITY) -> DataFrame:
    """Number of distinct cleansed trips whose corrected route crosses each cell.

    A corrected route visits each cell once and there is one route per ride,
    so a plain count per cell is the distinct-ride count; it combines
    map-side, which matters because central cells are crossed by most trips.
    """
    return cells_on_route(route_trips(rides, grid), grid).groupBy("cell").agg(F.count(F.lit(1)).alias("rides"))


def cells_on_route(trips: DataFrame, grid: Grid = CITY) -> DataFrame:
    """The cells of each trip's corrected route in no order: ``ride_id`` and ``cell``."""
    return (_route_columns(trips, grid).select("ride_id", "sx", "sy", "dy", "i", F.explode(F.sequence("lo", "hi")).alias("k"))
            .select("ride_id", _cell(grid).alias("cell")))


def passenger_survey(rides: DataFrame, seed: int, draws: int = 3, grid: Grid = CITY) -> DataFrame:
    """Draw up to ``draws`` rides of each pick-up cell without replacement, each
    time in proportion to their passengers: ``cell``, ``draw``, ``ride_id``, ``passenger_cnt``.

    Every ride gets an exponential arrival time whose rate is its passengers; the
    first to arrive are drawn.  Times depend on the seed and the ride alone, so
    the draw is repeatable, and each task passes on only its own first ones.
    """
    starts = latest_starts(cleanse(rides, grid), ["start_lon", "start_lat", "passenger_cnt"]).where("passenger_cnt >= 1")
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "ride_id"), 11) + 0.5) / float(1 << 53)
    timed = starts.select(geo.cell_of("start_lon", "start_lat", grid).alias("cell"), "ride_id", "passenger_cnt",
                          (-F.log(uniform) / F.col("passenger_cnt")).alias("arrival"))
    order = Window.partitionBy("cell").orderBy("arrival", "ride_id")
    return (timed.withColumn("draw", F.row_number().over(order)).where(F.col("draw") <= draws)
            .select("cell", "draw", "ride_id", "passenger_cnt"))


def zone_traffic(rides: DataFrame, zone: Zone) -> DataFrame:
    """Rides into, out of and within a zone by UTC hour of their latest START;
    rides without usable coordinates are left out."""
    columns = ["event_time", "start_lon", "start_lat", "end_lon", "end_lat"]
    starts = latest_starts(rides, columns).where(usable_coordinates())
    ends = starts.select(hour_start("event_time").alias("hour_start"), zone.holds("start_lon", "start_lat").alias("from_zone"),
                         zone.holds("end_lon", "end_lat").alias("to_zone"))
    return ends.where("from_zone OR to_zone").groupBy("hour_start").agg(
        F.count_if(~F.col("from_zone")).alias("entering"), F.count_if(~F.col("to_zone")).alias("leaving"),
        F.count_if(F.col("from_zone") & F.col("to_zone")).alias("within"))
