"""Driver shifts and idle gaps: runs of ride events and the time between them.

A driver may own a large share of all events, so sessions are found on a
summary: the first and last event of each driver in every five-minute slot,
which combines map-side.  No gap longer than a slot fits inside one, so a
window over these few rows finds every session.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cabflow.operators.rides import latest_events

SLOT_MINUTES = 5
HOUR = 3_600_000_000        # microseconds


def driver_sessions(rides: DataFrame, gap_minutes: int = 60) -> DataFrame:
    """Per driver, sessions of events with no gap longer than ``gap_minutes``.

    Returns ``driver_id, session_start, session_end, rides`` where rides is
    the number of distinct ride ids with an event in the session.  Repeated
    rows change nothing.
    """
    minute = 60 * 1_000_000
    events = (rides.select("driver_id", "ride_id", F.unix_micros("event_time").alias("t"))
              .where(F.col("driver_id").isNotNull() & F.col("t").isNotNull())
              .withColumn("slot", F.floor(F.col("t") / F.lit(min(SLOT_MINUTES, gap_minutes) * minute))))
    slots = events.groupBy("driver_id", "slot").agg(F.min("t").alias("lo"), F.max("t").alias("hi"))
    order = Window.partitionBy("driver_id").orderBy("slot")
    gap = F.col("lo") - F.lag("hi").over(order)
    slots = slots.withColumn("begins", F.when(F.coalesce(gap > gap_minutes * minute, F.lit(True)), F.col("lo")))
    # Sessions begin ever later, so a slot belongs to the latest one so far.
    started = F.max("begins").over(order.rowsBetween(Window.unboundedPreceding, 0))
    slots = slots.select("driver_id", "slot", started.alias("session_start"))
    return (events.join(slots, ["driver_id", "slot"]).groupBy("driver_id", "session_start")
            .agg(F.max("t").alias("session_end"), F.countDistinct("ride_id").alias("rides"))
            .select("driver_id", F.timestamp_micros("session_start").alias("session_start"),
                    F.timestamp_micros("session_end").alias("session_end"), "rides"))


def longest_idle_gaps(rides: DataFrame) -> DataFrame:
    """Per driver and UTC day, the longest gap from a drop-off to the pick-up
    that directly follows it (the earliest of equals).

    A gap counts whole for the day it begins in.  Gaps within an hour are found
    by windows of one driver's hour; those that reach further lie between the
    last event of an hour and the first of the driver's next one, so no window
    holds all events of a driver.
    """
    kinds = F.explode(F.array(*[F.struct(F.col(f"{kind}.driver_id"), F.unix_micros(f"{kind}.event_time").alias("t"),
                                         F.lit(kind == "e").alias("dropoff")) for kind in "se"])).alias("event")
    events = (latest_events(rides, ["driver_id", "event_time"]).select(kinds).select("event.*")
              .where(F.col("t").isNotNull()).withColumn("hour", F.floor(F.col("t") / HOUR)))
    event = F.struct("t", "dropoff")

    def gap(before: Column, after: Column) -> Column:
        length = after["t"] - before["t"]
        return F.when(before["dropoff"] & ~after["dropoff"],
                      F.struct(length.alias("length"), (-before["t"]).alias("minus_from")))

    within = Window.partitionBy("driver_id", "hour").orderBy("t", "dropoff")
    hours = (events.select("driver_id", "hour", event.alias("event"), F.lead(event).over(within).alias("next"))
             .groupBy("driver_id", "hour")
             .agg(F.min("event").alias("first"), F.max("event").alias("last"),
                  F.max(gap(F.col("event"), F.col("next"))).alias("inner")))
    following = F.lead("first").over(Window.partitionBy("driver_id").orderBy("hour"))
    longest = hours.withColumn("following", following).select(
        "driver_id", F.to_date(F.timestamp_micros(F.col("hour") * HOUR)).alias("day"),
        F.greatest("inner", gap(F.col("last"), F.col("following"))).alias("gap"))
    return (longest.where(F.col("gap").isNotNull()).groupBy("driver_id", "day").agg(F.max("gap").alias("gap"))
            .select("driver_id", "day", F.timestamp_micros(-F.col("gap.minus_from")).alias("idle_from"),
                    F.timestamp_micros(F.col("gap.length") - F.col("gap.minus_from")).alias("idle_until"),
                    (F.col("gap.length") / 1e6 / 60).alias("minutes")))
