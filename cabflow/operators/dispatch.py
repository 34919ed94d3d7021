"""Where cabs are when they are wanted, and which ride a cab was on.

Both operators look along one cab's time line.  A busy cab may own a large
share of all rows, so time lines are cut into slots, each of which is looked at
on its own, and only what reaches from one slot into the next is carried over.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabflow.functions import geo
from cabflow.functions.geo import CITY, Grid
from cabflow.operators.fares import latest_fares
from cabflow.operators.rides import latest_events, latest_starts
from cabflow.session import run_dir
from cabflow.sources.sinks import materialize

MINUTE = 60_000_000         # microseconds
CABS_PER_CELL = 4           # free cabs in a cab's cell of the first search, on average
NARROWEST = 10              # halvings of the box's height: cells of some 50 metres


def free_cabs(rides: DataFrame, minutes: int = 10, grid: Grid = CITY) -> DataFrame:
    """Where and when cabs stood free: ``taxi_id``, ``lon`` and ``lat`` of the
    drop-off, ``since`` (not included) and ``until`` (included), in microseconds.

    A cab stops being free at its next pick-up or drop-off and after ``minutes``.
    Drop-offs outside the box are left out.
    """
    span = minutes * MINUTE
    kinds = F.explode(F.array(*[F.struct(F.unix_micros(f"{e}.event_time").alias("t"), F.lit(e == "s").alias("pickup"),
                                         F.col(f"{e}.taxi_id").alias("taxi_id"), F.col(f"{e}.end_lon").alias("lon"),
                                         F.col(f"{e}.end_lat").alias("lat")) for e in "se"])).alias("event")
    events = (latest_events(rides, ["event_time", "taxi_id", "end_lon", "end_lat"]).select(kinds).select("event.*")
              .where("t IS NOT NULL AND taxi_id IS NOT NULL").withColumn("slot", F.floor(F.col("t") / span)))
    # No cab is free for longer than a slot, so one slot more shows what ends its wait.
    seen = events.select("*", F.explode(F.array(F.col("slot"), F.col("slot") - 1)).alias("line"))
    line = Window.partitionBy("taxi_id", "line").orderBy("t")
    next_pickup = F.min(F.when(F.col("pickup"), F.col("t"))).over(line.rangeBetween(0, Window.unboundedFollowing))
    next_dropoff = F.min(F.when(~F.col("pickup"), F.col("t"))).over(line.rangeBetween(1, Window.unboundedFollowing))
    waits = seen.withColumn("until", F.least(next_pickup, next_dropoff, F.col("t") + span))
    return (waits.where(~F.col("pickup") & (F.col("line") == F.col("slot")) & (F.col("until") > F.col("t"))
                        & geo.in_box("lon", "lat", grid))
            .select("taxi_id", "lon", "lat", F.col("t").alias("since"), "until"))


def nearest_free_cab(spark: SparkSession, rides: DataFrame, minutes: int = 10, grid: Grid = CITY) -> DataFrame:
    """For every pick-up in the box the nearest cab that had become free within
    ``minutes``: ``ride_id``, ``nearest_taxi_id`` and ``distance_km``.

    Ties go to the smaller cab; pick-ups without a free cab have no row.  Cabs
    and pick-ups are dealt to cells and time slots.  A pick-up looks at its own
    cell and those around it.  What it finds within the width of a cell is the
    nearest there is; otherwise it looks again in cells twice as wide.  The first
    width follows from how closely cabs stand where most of them are.
    """
    folder, span = run_dir(spark, "free-cabs"), minutes * MINUTE
    cabs = materialize(spark, free_cabs(rides, minutes, grid), f"{folder}/cabs")
    starts = latest_starts(rides, ["event_time", "start_lon", "start_lat"]).where(geo.in_box("start_lon", "start_lat", grid))
    open_rides = materialize(spark, starts.select("ride_id", F.unix_micros("event_time").alias("t"), "start_lon", "start_lat"),
                             f"{folder}/rides")
    height, level, found = grid.lat_north - grid.lat_south, 0, []
    while level < NARROWEST and _crowding(cabs, height / 2 ** level, span, grid) > CABS_PER_CELL:
        level += 1
    while True:
        side = height / 2 ** level
        best = _nearest_within(open_rides, cabs, side, span, grid)
        if level == 0:
            found.append(best)
            break
        # Differences of single-precision degrees are off by far less than this.
        near = materialize(spark, best.where(F.col("distance_km") <= 0.999 * side * grid.km_per_degree), f"{folder}/near-{level}")
        found.append(near)
        open_rides = materialize(spark, open_rides.join(near, "ride_id", "left_anti"), f"{folder}/rides-{level}")
        level -= 1
    whole = found[0]
    for part in found[1:]:
        whole = whole.union(part)
    return whole


def _place(lon: str, lat: str, side: float, grid: Grid) -> tuple[Column, Column]:
    """Column and row of a point's cell, which is ``side`` degrees high."""
    # A degree of longitude is at least 0.75 of one of latitude in the box.
    return (F.floor((F.col(lon).cast("double") - grid.lon_west) / (side / 0.75)),
            F.floor((F.col(lat).cast("double") - grid.lat_south) / side))


def _crowding(cabs: DataFrame, side: float, span: int, grid: Grid) -> float:
    """How many cabs became free in a cab's own cell and time slot, on average over all cabs."""
    cells = cabs.groupBy(F.floor(F.col("since") / span), *_place("lon", "lat", side, grid)).count()
    return cells.agg(F.sum(F.col("count") * F.col("count")) / F.sum("count")).first()[0] or 0


def _nearest_within(pickups: DataFrame, cabs: DataFrame, side: float, span: int, grid: Grid) -> DataFrame:
    """Each pick-up's nearest cab among those in its own cell and the eight
    around it.  A cell is ``side`` degrees high and no less wide in kilometres."""
    x, y = _place("lon", "lat", side, grid)
    standing = cabs.select("*", x.alias("x"), y.alias("y"),
                           F.explode(F.sequence(F.floor(F.col("since") / span), F.floor(F.col("until") / span))).alias("slot"))
    x, y = _place("start_lon", "start_lat", side, grid)
    around = F.array(*[F.struct((x + i).alias("x"), (y + j).alias("y")) for i in (-1, 0, 1) for j in (-1, 0, 1)])
    asking = pickups.select("*", F.floor(F.col("t") / span).alias("slot"), F.explode(around).alias("cell")).select("*", "cell.*")
    met = asking.join(standing, ["slot", "x", "y"]).where((F.col("since") < F.col("t")) & (F.col("t") <= F.col("until")))
    distance = geo.distance_km("lon", "lat", "start_lon", "start_lat", corrected=True, grid=grid)
    return (met.groupBy("ride_id").agg(F.min(F.struct(distance.alias("km"), "taxi_id")).alias("best"))
            .select("ride_id", F.col("best.taxi_id").alias("nearest_taxi_id"), F.col("best.km").alias("distance_km")))


def fares_by_cab_and_time(rides: DataFrame, fares: DataFrame, slot_minutes: int = 360) -> DataFrame:
    """Match every ride's latest fare to the START its cab had last made at or
    before the fare's start: ``ride_id``, ``taxi_id``, ``start_time``,
    ``matched_ride_id`` and ``gap_seconds``, the last two null without one.

    Ride ids are not compared; of STARTs at one time the smallest ride wins.
    A START within the fare's own time slot is found there.  For the others, each
    slot's last START is carried on to the cab's next slots, of which there are
    few however many rides they hold.
    """
    width = slot_minutes * MINUTE
    begun = latest_starts(rides, ["taxi_id", "event_time"]).select(
        "taxi_id", F.unix_micros("event_time").alias("t"), F.lit(None).cast("long").alias("fare"), (-F.col("ride_id")).alias("minus_id"))
    paid = latest_fares(fares, ["taxi_id", "start_time"])
    asking = paid.select("taxi_id", F.unix_micros("start_time").alias("t"), F.col("ride_id").alias("fare"),
                         F.lit(None).cast("long").alias("minus_id"))
    both = begun.union(asking).where("taxi_id IS NOT NULL AND t IS NOT NULL").withColumn("slot", F.floor(F.col("t") / width))
    start = F.when(F.col("minus_id").isNotNull(), F.struct("t", "minus_id"))
    slots = both.groupBy("taxi_id", "slot").agg(F.max(start).alias("last"))
    earlier = Window.partitionBy("taxi_id").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = slots.select("taxi_id", "slot", F.max("last").over(earlier).alias("carried"))
    within = Window.partitionBy("taxi_id", "slot").orderBy("t").rangeBetween(Window.unboundedPreceding, 0)
    asked = both.withColumn("own", F.max(start).over(within)).where("fare IS NOT NULL")
    matched = asked.join(slots, ["taxi_id", "slot"]).select(
        F.col("fare").alias("ride_id"), F.coalesce("own", "carried").alias("match"), F.col("t").alias("asked"))
    return paid.join(matched, "ride_id", "left").select(
        "ride_id", "taxi_id", "start_time", (-F.col("match.minus_id")).alias("matched_ride_id"),
        ((F.col("asked") - F.col("match.t")) / 1e6).alias("gap_seconds"))
