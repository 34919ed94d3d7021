"""Forecast of pick-ups per area and hour.

Areas share the city's weekly rhythm, so a forecast is an area's weekly
pick-ups times the share that the hour has of the city's week.  Single areas
have too few pick-ups in an hour to show a rhythm of their own; it is taken in
only as far as its pick-ups outweigh chance.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabflow.functions import geo
from cabflow.functions.geo import CITY, Grid
from cabflow.operators.learn import SPLIT_TIME
from cabflow.operators.rides import cleanse, latest_starts

WEEK_HOURS = 168
BLOCK = 10                  # cells along the side of an area
PRIOR = 20.0                # pick-ups that the city's rhythm counts for in an area's hour


def area_of(lon: str, lat: str, grid: Grid = CITY) -> Column:
    """The block of ten by ten grid cells that holds a point."""
    across = grid.columns // BLOCK
    return (F.floor(geo.grid_x(F.col(lon), grid) / BLOCK)
            + across * F.floor(geo.grid_y(F.col(lat), grid) / BLOCK)).cast("int")


def demand_forecast(rides: DataFrame, start: dt.datetime = SPLIT_TIME, weeks: int = 3, grid: Grid = CITY) -> DataFrame:
    """``area``, ``hour_start`` and ``predicted_pickups`` for the 168 hours from
    ``start``, in every area that had a pick-up before.

    Learns from cleansed pick-ups, one per ride, of the ``weeks`` before
    ``start``; areas whose pick-ups are all older get zeros.  All joins are with
    tables of at most one row per hour of the week or per area of the grid.
    """
    begin = F.lit(start)
    hours = F.floor((F.unix_seconds("event_time") - F.unix_seconds(begin)) / 3600)
    pickups = (latest_starts(cleanse(rides, grid), ["event_time", "start_lon", "start_lat"])
               .where(F.col("event_time") < begin)
               .groupBy(area_of("start_lon", "start_lat", grid).alias("area"), hours.alias("at"))
               .agg(F.count("*").alias("pickups")))
    recent = F.when(F.col("at") >= -weeks * WEEK_HOURS, F.col("pickups")).otherwise(0)
    counts = (pickups.groupBy("area", F.pmod("at", F.lit(WEEK_HOURS)).alias("hour"))
              .agg(F.sum(recent).alias("own")))
    areas = counts.groupBy("area").agg(F.sum("own").alias("all"))
    rhythm = counts.groupBy("hour").agg(F.sum("own").alias("city"))
    total = counts.agg(F.sum("own").alias("total"))
    week = rides.sparkSession.range(WEEK_HOURS).toDF("hour").join(rhythm, "hour", "left")
    expected = F.col("all") * F.coalesce("city", F.lit(0)) / F.greatest("total", F.lit(1))
    own = F.coalesce("own", F.lit(0))
    # The more pick-ups are expected, the more the area's own count tells.
    trust = expected / (expected + PRIOR)
    return (areas.join(F.broadcast(week.join(F.broadcast(total)))).join(counts, ["area", "hour"], "left")
            .select("area", F.timestamp_seconds(F.unix_seconds(begin) + F.col("hour") * 3600).alias("hour_start"),
                    ((expected + trust * (own - expected)) / weeks).alias("predicted_pickups")))
