"""Trips: a ride's START and END events merged into one row.

Every operator here starts from ``latest_events`` (one hash aggregation on
``ride_id``), so a ride's repeated or re-sent events resolve to the
latest-arriving one of each kind before anything else happens.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabflow.functions import geo
from cabflow.functions.geo import CITY, Grid
from cabflow.functions.time import seconds_between, utc_day
from cabflow.operators.fares import latest_fares
from cabflow.operators.rides import latest_events
from cabflow.schemas import RIDE_COLUMNS

TRIP_COLUMNS = [
    "ride_id", "start_time", "end_time", "start_lon", "start_lat", "end_lon", "end_lat",
    "passenger_cnt", "taxi_id", "driver_id",
]

_CARRIED = ["start_lon", "start_lat", "end_lon", "end_lat", "passenger_cnt", "taxi_id", "driver_id"]


def _trip_row(events: DataFrame) -> DataFrame:
    """Flatten ``latest_events`` output into trip columns plus arrival times."""
    return events.select(
        "ride_id",
        F.col("s.event_time").alias("start_time"),
        F.col("e.event_time").alias("end_time"),
        *[F.when(F.col("s").isNotNull(), F.col(f"s.{c}")).otherwise(F.col(f"e.{c}")).alias(c)
          for c in _CARRIED],
        F.col("s.ingest_time").alias("start_ingest"),
        F.col("e.ingest_time").alias("end_ingest"),
    )


def assemble_trips(rides: DataFrame) -> DataFrame:
    """One trip per ride: start and end times from the latest START and END.

    Coordinates, passengers, taxi and driver come from the START when there
    is one, otherwise from the END.  Keeps ``start_ingest``/``end_ingest``
    so later upserts can tell which event is newer.
    """
    return _trip_row(latest_events(rides))


def upsert_trips(current: DataFrame | None, rides: DataFrame) -> DataFrame:
    """Merge new ride events into a trips table keyed by ``ride_id``.

    The table keeps, per ride, the latest-arriving START and END seen so far,
    so applying the same events again, or in several batches in any order,
    yields the same table.  The current table and the new events meet in one
    aggregation on ``ride_id``.
    """
    if current is None:
        return assemble_trips(rides)
    start_part = F.struct(*[F.col(c) for c in ["start_time", *_CARRIED, "start_ingest"]])
    end_part = F.struct(*[F.col(c) for c in ["end_time", *_CARRIED, "end_ingest"]])
    fresh = assemble_trips(rides)
    both = current.unionByName(fresh)
    merged = both.groupBy("ride_id").agg(
        F.max_by(F.when(F.col("start_ingest").isNotNull(), start_part),
                 F.when(F.col("start_ingest").isNotNull(), F.struct("start_ingest", "start_time"))).alias("s"),
        F.max_by(F.when(F.col("end_ingest").isNotNull(), end_part),
                 F.when(F.col("end_ingest").isNotNull(), F.struct("end_ingest", "end_time"))).alias("e"),
    )
    return merged.select(
        "ride_id",
        F.col("s.start_time").alias("start_time"),
        F.col("e.end_time").alias("end_time"),
        *[F.when(F.col("s").isNotNull(), F.col(f"s.{c}")).otherwise(F.col(f"e.{c}")).alias(c) for c in _CARRIED],
        F.col("s.start_ingest").alias("start_ingest"),
        F.col("e.end_ingest").alias("end_ingest"),
    )


def ride_durations(rides: DataFrame) -> DataFrame:
    """Complete rides with start, end and duration in minutes (unrounded)."""
    ev = latest_events(rides, ["event_time"]).where(F.col("s").isNotNull() & F.col("e").isNotNull())
    return ev.select(
        "ride_id",
        F.col("s.event_time").alias("start_time"),
        F.col("e.event_time").alias("end_time"),
        (seconds_between(F.col("s.event_time"), F.col("e.event_time")) / 60.0).alias("minutes"),
    )


def rides_under_way(rides: DataFrame) -> DataFrame:
    """Rides under way, and the cabs that drive them, at each whole minute.

    A ride counts from its START up to, but not at, its END.  Rides are summed
    per minute and cab first, which combines map-side, so neither a busy minute
    nor a busy cab meets in one task.
    """
    def first_minute(event: str) -> Column:
        return F.ceil(F.unix_micros(f"{event}.event_time") / 60_000_000)

    span = latest_events(rides, ["event_time", "taxi_id"]).select(
        F.col("s.taxi_id").alias("taxi_id"), first_minute("s").alias("first"), first_minute("e").alias("end"))
    return (span.where(F.col("first") < F.col("end"))
            .select("taxi_id", F.explode(F.sequence("first", F.col("end") - 1)).alias("minute"))
            .groupBy("minute", "taxi_id").agg(F.count("*").alias("rides"))
            .groupBy("minute").agg(F.sum("rides").alias("rides"), F.count("taxi_id").alias("cabs"))
            .select(F.timestamp_seconds(F.col("minute") * 60).alias("minute"), "rides", "cabs"))


def long_rides(rides: DataFrame, max_minutes: int = 120) -> DataFrame:
    """Rides that started and either never ended or lasted longer than the limit."""
    ev = latest_events(rides, ["event_time"]).where(F.col("s").isNotNull())
    too_long = F.unix_micros(F.col("e.event_time")) - F.unix_micros(F.col("s.event_time")) \
        > F.lit(max_minutes * 60 * 1_000_000)
    return ev.where(F.col("e").isNull() | too_long).select(
        "ride_id", F.col("s.event_time").alias("start_time"), F.col("e.event_time").alias("end_time"))


def trips_to_events(rides: DataFrame) -> DataFrame:
    """Complete trips turned back into a START and an END event each.

    Both events carry the START's fields; only ``event_time`` differs.
    """
    ev = latest_events(rides).where(F.col("s").isNotNull() & F.col("e").isNotNull())
    kinds = F.explode(F.array(F.lit(True), F.lit(False))).alias("_kind")
    out = ev.select("s", "e", kinds)
    return out.select(
        *[(F.col("_kind").alias(c) if c == "is_start"
           else F.when(F.col("_kind"), F.col("s.event_time")).otherwise(F.col("e.event_time")).alias(c)
           if c == "event_time" else F.col(f"s.{c}").alias(c))
          for c in RIDE_COLUMNS])


def _complete_with_fare(rides: DataFrame, fares: DataFrame) -> DataFrame:
    """Complete rides (latest START and END) joined to their latest fare.

    Both sides are keyed by ``ride_id`` after their aggregations, so the
    join is one-to-one and cannot be skewed.
    """
    ev = latest_events(rides, ["event_time"]).where(F.col("s").isNotNull() & F.col("e").isNotNull())
    ev = ev.select("ride_id",
                   (seconds_between(F.col("s.event_time"), F.col("e.event_time")) / 60.0).alias("minutes"))
    return ev.join(latest_fares(fares, ["tip", "tolls", "total_fare"]), "ride_id", "inner")


def price_trips(rides: DataFrame, fares: DataFrame) -> DataFrame:
    """Price complete trips as 3 + minutes + tip + tolls (double, stored as float)."""
    j = _complete_with_fare(rides, fares)
    total = (F.lit(3.0) + F.col("minutes") + F.col("tip").cast("double") + F.col("tolls").cast("double"))
    return j.select("ride_id", "minutes", "tip", "tolls", total.cast("float").alias("total_fare"))


def fare_total_audit(rides: DataFrame, fares: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Fares whose recorded total differs from 3 + minutes + tip + tolls."""
    j = _complete_with_fare(rides, fares).where(
        F.col("tip").isNotNull() & F.col("tolls").isNotNull() & F.col("total_fare").isNotNull())
    expected = F.lit(3.0) + F.col("minutes") + F.col("tip").cast("double") + F.col("tolls").cast("double")
    out = j.select("ride_id", expected.alias("expected"), F.col("total_fare").alias("recorded"))
    out = out.withColumn("diff", F.col("recorded").cast("double") - F.col("expected"))
    return out.where(F.abs(F.col("diff")) > tolerance)


def out_of_order_ends(rides: DataFrame) -> DataFrame:
    """Rides whose first END reached the feed before their first START."""
    first = rides.groupBy("ride_id").agg(
        F.min(F.when(F.col("is_start"), F.struct("ingest_time", "event_time"))).alias("fs"),
        F.min(F.when(~F.col("is_start"), F.struct("ingest_time", "event_time"))).alias("fe"),
    )
    return first.where(F.col("fe.ingest_time") < F.col("fs.ingest_time")).select(
        "ride_id",
        F.col("fs.ingest_time").alias("start_ingest"), F.col("fe.ingest_time").alias("end_ingest"),
        F.col("fs.event_time").alias("start_time"), F.col("fe.event_time").alias("end_time"),
    )


def late_events(rides: DataFrame, lateness_minutes: int = 10) -> DataFrame:
    """Events that reached the feed more than ``lateness_minutes`` after they happened."""
    delay_us = F.unix_micros("ingest_time") - F.unix_micros("event_time")
    return rides.where(delay_us > F.lit(lateness_minutes * 60 * 1_000_000)).select(
        "ride_id", "is_start", "event_time", "ingest_time",
        (delay_us.cast("double") / 1_000_000.0).alias("delay_seconds"))


def trip_table(rides: DataFrame, fares: DataFrame, grid: Grid = CITY) -> DataFrame:
    """Complete rides inside the box with their fare, duration, distance and
    cells; ``start_lon`` and ``start_lat`` come last.

    Each ride's latest START, END and fare count; all but the END's time and the
    money come from the START.
    """
    ev = latest_events(rides, ["event_time", "taxi_id", "driver_id", "passenger_cnt", "start_lon", "start_lat", "end_lon", "end_lat"])
    inside = geo.in_box("s.start_lon", "s.start_lat", grid) & geo.in_box("s.end_lon", "s.end_lat", grid)
    paid = latest_fares(fares, ["payment_type", "tip", "tolls", "total_fare"])
    return ev.where(F.col("e").isNotNull() & inside).join(paid, "ride_id").select(
        "ride_id", utc_day("s.event_time").alias("day"), "s.driver_id", "s.taxi_id", "s.passenger_cnt",
        F.col("s.event_time").alias("start_time"), F.col("e.event_time").alias("end_time"),
        (seconds_between("s.event_time", "e.event_time") / 60).alias("minutes"),
        geo.cell_of("s.start_lon", "s.start_lat", grid).alias("start_cell"), geo.cell_of("s.end_lon", "s.end_lat", grid).alias("end_cell"),
        geo.distance_km("s.start_lon", "s.start_lat", "s.end_lon", "s.end_lat", corrected=True, grid=grid).alias("distance_km"),
        "payment_type", "tip", "tolls", "total_fare", "s.start_lon", "s.start_lat")
