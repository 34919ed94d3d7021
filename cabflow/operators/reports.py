"""Per-driver and per-hour reports over trips and fares."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabflow.functions.geo import CITY, Grid
from cabflow.functions.time import utc_day, utc_hour_of_day
from cabflow.operators.fares import latest_fares
from cabflow.operators.rides import both_ends_in_box, latest_starts, usable_coordinates
from cabflow.operators.trips import ride_durations
from cabflow.schemas import RIDE_COLUMNS


def driver_daily_summary(rides: DataFrame, fares: DataFrame) -> DataFrame:
    """Per driver and UTC day of the ride's start: rides, fare and tip totals.

    Both inputs are first reduced to one row per ride (latest START, latest
    fare), joined one-to-one on ``ride_id``, and summed per driver and day
    with map-side combining.
    """
    starts = latest_starts(rides, ["driver_id", "event_time"]).select("ride_id", "driver_id", utc_day("event_time").alias("day"))
    money = latest_fares(fares, ["total_fare", "tip"])
    j = starts.join(money, "ride_id", "left")
    return j.groupBy("driver_id", "day").agg(
        F.count(F.lit(1)).alias("rides"),
        F.sum(F.col("total_fare").cast("double")).alias("fare_total"),
        F.sum(F.col("tip").cast("double")).alias("tip_total"),
    )


def duration_quantiles(rides: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per UTC hour of day of the start: ride count and approximate median,
    90th and 99th percentile duration in minutes.

    ``percentile_approx`` keeps a mergeable sketch per group, so each task
    summarises its share and only sketches are shuffled; the rank error is
    at most ``1 / accuracy`` of the group size.
    """
    d = ride_durations(rides).withColumn("hour", utc_hour_of_day("start_time"))
    q = F.percentile_approx("minutes", [0.5, 0.9, 0.99], accuracy)
    return (d.groupBy("hour").agg(F.count(F.lit(1)).alias("rides"), q.alias("q"))
            .select("hour", "rides", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def shared_cabs(rides: DataFrame) -> DataFrame:
    """Cabs driven by more than one driver: per ``taxi_id`` the number of
    distinct drivers and of rides, over each ride's latest START.

    Distinct drivers per cab is a two-level aggregation that combines
    map-side, so the cab of a very busy driver costs no more than another.
    """
    starts = latest_starts(rides, ["taxi_id", "driver_id"]).where(F.col("taxi_id").isNotNull())
    return (starts.groupBy("taxi_id")
            .agg(F.countDistinct("driver_id").alias("drivers"), F.count(F.lit(1)).alias("rides"))
            .where(F.col("drivers") >= 2))


def feed_quality(rides: DataFrame, fares: DataFrame, grid: Grid = CITY, late_minutes: int = 10) -> DataFrame:
    """How complete and clean the feeds were on each UTC day of ``event_time``.

    Of the day's rows: ``events``, ``repeated`` (copies beyond the first),
    ``unusable`` (a null or NaN coordinate), ``outside`` (usable, but an end is out
    of the box) and ``late``.  Of the rides with a START that day: ``started``,
    ``without_end`` and ``without_fare``, on whatever day those came.
    """
    day, usable = utc_day("event_time").alias("day"), usable_coordinates()
    late = F.unix_micros("ingest_time") - F.unix_micros("event_time") > late_minutes * 60_000_000
    # Copies combine before the shuffle, so a row repeated very often is no burden.
    rows = rides.groupBy(*RIDE_COLUMNS).agg(F.count("*").alias("copies"))

    def rows_with(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("copies")).otherwise(0))

    events = rows.groupBy(day).agg(
        F.sum("copies").alias("events"), F.sum(F.col("copies") - 1).alias("repeated"), rows_with(~usable).alias("unusable"),
        rows_with(usable & ~both_ends_in_box(grid)).alias("outside"), rows_with(late).alias("late"))
    started = F.collect_set(F.when(F.col("is_start"), utc_day("event_time"))).alias("days")
    seen = rides.groupBy("ride_id").agg(started, F.bool_or(~F.col("is_start")).alias("ended"))
    paid = fares.select("ride_id", F.lit(True).alias("paid")).distinct()
    starts = (seen.join(paid, "ride_id", "left").select(F.explode("days").alias("day"), "ended", "paid").groupBy("day")
              .agg(F.count("*").alias("started"), F.count_if(~F.col("ended")).alias("without_end"),
                   F.count_if(F.col("paid").isNull()).alias("without_fare")))
    return events.join(starts, "day", "left").na.fill(0, ["started", "without_end", "without_fare"])
