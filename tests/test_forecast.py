"""Forecast of pick-ups: its rows, and its error on a week it has not seen."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cabflow.operators.forecast import area_of, demand_forecast
from cabflow.operators.rides import cleanse, latest_starts
from cabflow.schemas import TAXI_RIDES
from cabflow.sources.tables import read_rides

START = dt.datetime(2020, 1, 22, tzinfo=dt.timezone.utc)


def actual(rides):
    """Pick-ups by area and hour, with the week as a number from ``START``."""
    starts = latest_starts(cleanse(rides), ["event_time", "start_lon", "start_lat"])
    hour = F.floor((F.unix_seconds("event_time") - int(START.timestamp())) / 3600)
    found = starts.groupBy(area_of("start_lon", "start_lat").alias("area"), hour.alias("hour")).count().collect()
    return {(r["area"], r["hour"]): r["count"] for r in found}


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_beats_last_weeks_counts(spark, sf_small, size):
    rides = read_rides(spark, f"{os.path.dirname(sf_small)}/{size}")
    counts = actual(rides)
    rows = demand_forecast(rides).select("area", F.unix_seconds("hour_start").alias("at"), "predicted_pickups").collect()
    areas = {area for area, hour in counts if hour < 0}
    hours = {(r["area"], (r["at"] - int(START.timestamp())) // 3600): r["predicted_pickups"] for r in rows}
    assert len(rows) == len(hours) and set(hours) == {(a, h) for a in areas for h in range(168)}
    assert min(hours.values()) >= 0
    error = sum((p - counts.get(k, 0)) ** 2 for k, p in hours.items())
    naive = sum((counts.get((a, h - 168), 0) - counts.get((a, h), 0)) ** 2 for a, h in hours)
    assert error <= 0.7 * naive, error / naive


def test_nothing_to_learn_from_gives_no_rows(spark):
    assert demand_forecast(spark.createDataFrame([], TAXI_RIDES)).count() == 0
