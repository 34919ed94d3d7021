"""Free cabs, shared rides, zones, surveys, the trip table and imported lines.

Rides are made up for the tests where the tables' own don't show a case.
"""

import datetime as dt
import itertools
import os
import random
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cabflow import schemas
from cabflow.functions.text import fare_line, ride_line
from cabflow.functions.zones import Zone
from cabflow.operators import cells, dispatch, sharing
from cabflow.plans import batch
from cabflow.sources.lines import parse_ride_lines
from cabflow.sources.tables import read_fares, read_rides
from cabflow.streaming import jobs
from test_streaming import _cuts, _feed, _release, _same

START = dt.datetime(2020, 1, 5, tzinfo=dt.timezone.utc)


def crowd(spark, count, spread, seed=1):
    """Rides that begin within half an hour, ``spread`` degrees apart at most."""
    draw, rows = random.Random(seed), []
    for ride in range(count):
        lon, lat = -73.9 + draw.random() * spread, 40.75 + draw.random() * spread
        ends = (lon, lat, lon + (draw.random() - 0.3) * 0.05, lat + (draw.random() - 0.3) * 0.05)
        begin = START + dt.timedelta(seconds=draw.randrange(1800))
        for is_start, at in ((True, begin), (False, begin + dt.timedelta(seconds=draw.randrange(60, 900)))):
            rows.append((ride, is_start, at, *ends, draw.randrange(0, 5), draw.randrange(12), 1, at))
    return spark.createDataFrame(rows + rows[:3], schemas.TAXI_RIDES)


def test_free_cabs_are_the_same_however_wide_the_search_begins(spark, monkeypatch):
    rides = crowd(spark, 300, 0.08)
    wide = dispatch.nearest_free_cab(spark, rides)
    assert wide.count() > 100
    monkeypatch.setattr(dispatch, "CABS_PER_CELL", 0.05)
    _same(dispatch.nearest_free_cab(spark, rides), wide)


def test_the_search_for_cabs_begins_as_narrow_as_they_stand(spark, monkeypatch):
    sides, search = [], dispatch._nearest_within
    monkeypatch.setattr(dispatch, "_nearest_within", lambda *args: sides.append(args[2]) or search(*args))
    # All cabs of the city stand in a hundredth of it.
    dispatch.nearest_free_cab(spark, crowd(spark, 300, 0.004))
    assert sides[0] < 0.02 and sides == sorted(sides)


def test_nothing_comes_from_no_rides(spark):
    none, paid = spark.createDataFrame([], schemas.TAXI_RIDES), spark.createDataFrame([], schemas.TAXI_FARES)
    assert dispatch.nearest_free_cab(spark, none).count() == 0
    assert sharing.shareable_rides(spark, none).count() == 0
    assert dispatch.fares_by_cab_and_time(none, paid).count() == 0


@pytest.mark.parametrize("slot", [1, 360])
def test_fares_match_the_last_start_in_any_slot(spark, sf_tiny, slot):
    rides, fares = read_rides(spark, sf_tiny), read_fares(spark, sf_tiny)
    _same(dispatch.fares_by_cab_and_time(rides, fares, slot), dispatch.fares_by_cab_and_time(rides, fares, 60 * 24 * 365))


def test_shared_rides_equal_all_pairs(spark):
    rides = crowd(spark, 80, 0.004)
    routes = {}
    for ride, _, cell in cells.route_cells_corrected(rides).collect():
        routes.setdefault(ride, set()).add(cell)
    trips = {r.ride_id: r for r in rides.where("is_start").collect()}

    def way(r):
        column, row = (lambda lon: int((74.05 - abs(lon)) // 0.0014)), (lambda lat: int((41 - lat) // 0.00125))
        return column(r.end_lon) - column(r.start_lon), row(r.end_lat) - row(r.start_lat)

    expected = set()
    for a, b in itertools.combinations(sorted(routes), 2):
        shared, least = len(routes[a] & routes[b]), min(len(routes[a]), len(routes[b]))
        near = abs((trips[a].event_time - trips[b].event_time).total_seconds()) <= 600
        if near and 2 * shared >= least and sum(x * y for x, y in zip(way(trips[a]), way(trips[b]))) > 0:
            expected.add((a, b, shared, shared / least))
    assert len(expected) > 50
    assert {tuple(r) for r in sharing.shareable_rides(spark, rides).collect()} == expected


def test_shared_rides_are_settled_where_they_meet(spark, capsys):
    rides = crowd(spark, 200, 0.004, seed=4)
    # Short spans have many time slots, whose borders must not part or repeat a pair.
    near, wide = sharing.shareable_rides(spark, rides, 3), sharing.shareable_rides(spark, rides, 30)
    begun = rides.where("is_start").select("ride_id", "event_time").distinct()
    a, b = (begun.toDF(f"ride_{side}", f"t_{side}") for side in "ab")
    apart = F.abs(F.unix_micros("t_a") - F.unix_micros("t_b"))
    expected = wide.join(a, "ride_a").join(b, "ride_b").where(apart <= 180_000_000).select(*near.columns)
    assert expected.count() > 20
    _same(near, expected)
    near.explain()
    plan = capsys.readouterr().out
    assert plan.count("Join") == 1 and "Aggregate" not in plan


CORNERS = [(0.0, 0.0), (4.0, 1.0), (8.0, 0.0), (6.0, 3.0), (8.0, 8.0), (4.0, 4.5), (0.0, 8.0), (2.0, 4.0)]


def plain_holds(x, y):
    inside = False
    for (a, b), (c, d) in zip(CORNERS, CORNERS[1:] + CORNERS[:1]):
        turn = (c - a) * (y - b) - (d - b) * (x - a)
        if turn == 0 and min(a, c) <= x <= max(a, c) and min(b, d) <= y <= max(b, d):
            return True
        inside ^= (b > y) != (d > y) and x < a + (c - a) * (y - b) / (d - b)
    return inside


@pytest.mark.parametrize("corners", [CORNERS, CORNERS[::-1], CORNERS[3:] + CORNERS[:3]])
def test_a_zone_holds_the_points_of_its_polygon(spark, corners):
    draw = random.Random(2)
    points = [(x / 4, y / 4) for x in range(-2, 36) for y in range(-2, 36)] + [(draw.uniform(-1, 9), draw.uniform(-1, 9)) for _ in range(2000)]
    points += [(None, 1.0), (float("nan"), 1.0), (1e300, 1.0)]
    held = spark.createDataFrame(points, "x double, y double").withColumn("held", Zone(corners).holds("x", "y")).collect()
    assert len(held) == len(points)
    for x, y, found in held:
        assert found is None if x is None else bool(found) == (x == x and plain_holds(x, y)), (x, y)


def test_a_survey_is_repeatable_and_follows_passengers(spark):
    rides = crowd(spark, 6000, 0.15, seed=3)
    drawn = cells.passenger_survey(rides, 7)
    _same(drawn, cells.passenger_survey(rides.repartition(7), 7))
    assert drawn.exceptAll(cells.passenger_survey(rides, 8)).count() > 0
    assert drawn.where("passenger_cnt < 1 OR draw NOT BETWEEN 1 AND 3").count() == 0
    several = drawn.groupBy("cell").agg(F.count("*").alias("n"), F.max("draw").alias("last"), F.countDistinct("ride_id").alias("rides"))
    assert several.where("n <> last OR n <> rides").count() == 0
    first = drawn.where("draw = 1").agg(F.avg("passenger_cnt")).first()[0]
    assert first > rides.where("passenger_cnt > 0").agg(F.avg("passenger_cnt")).first()[0]


def test_the_trip_table_can_be_written_again_and_skips_files(spark, sf_small):
    out = tempfile.mkdtemp(prefix="trips-")
    first = [tuple(r) for r in batch.trip_table_job(spark, sf_small, out, files=64).collect()]
    again = batch.trip_table_job(spark, sf_small, out, files=64)
    assert sorted(map(repr, first)) == sorted(repr(tuple(r)) for r in again.collect())
    day, *_ = os.listdir(f"{out}/trips")
    assert any(name.startswith("day=") for name in os.listdir(f"{out}/trips")), day
    whole, west = 0, 0
    for folder, _, names in os.walk(f"{out}/trips"):
        for name in names:
            if name.endswith(".parquet"):
                group = pq.ParquetFile(os.path.join(folder, name)).metadata.row_group(0)
                stats = {group.column(i).path_in_schema: group.column(i).statistics for i in range(group.num_columns)}
                whole += 1
                west += stats["start_lat"].min <= 40.6 and stats["start_lon"].max >= -73.8
    assert whole >= 28 and west < whole


def test_lines_that_are_no_rides_are_set_aside(spark, odd_dir):
    ride = "7,START,2020-01-01T12:00:00.250Z,-73.9947,NaN,null,40.5,null,1,2"
    bad = ["", "null", ride + ",3", ride[:-2], ride.replace("START", "start"), ride.replace("7,", "x,", 1), ride.replace("40.5", "40,5"),
           ride.replace("null,1", "70000,1"), ride.replace("Z", ""), ride.replace("01-01", "13-01"), " " + ride, ride + "\r"]
    parsed = parse_ride_lines(spark.createDataFrame([(v,) for v in [ride, *bad]], "value string")).collect()
    assert [r.value for r in parsed if r.ride is None] == bad
    found = parsed[0].ride
    assert (found.ride_id, found.is_start, found.end_lon, found.passenger_cnt, found.driver_id) == (7, True, None, None, 2)
    assert found.start_lat != found.start_lat and found.event_time.microsecond == 250000
    path, out = f"{tempfile.mkdtemp(prefix='lines-')}/lines", tempfile.mkdtemp(prefix="import-")
    rides, fares = read_rides(spark, odd_dir), read_fares(spark, odd_dir)
    rides.select(ride_line().alias("value")).union(fares.select(fare_line().alias("value"))).write.text(path)
    _same(batch.import_ride_lines(spark, path, out), rides.drop("ingest_time"))
    assert spark.read.parquet(f"{out}/quarantine").count() == fares.count()


@pytest.mark.parametrize("job", ["cell_activity_windows_late", "cab_status_stream"])
def test_streams_go_on_where_they_stopped(spark, sf_tiny, job):
    folder, parts = _feed(sf_tiny, "taxi_rides", _cuts(), 2)
    out, run = tempfile.mkdtemp(prefix="out-"), getattr(jobs, job)
    run(spark, sf_tiny, out_dir=out, rides_folder=folder, max_files_per_trigger=1)
    _release(parts, 2)
    got = run(spark, sf_tiny, out_dir=out, rides_folder=folder, max_files_per_trigger=1)
    _same(got, run(spark, sf_tiny))
    _same(run(spark, sf_tiny, out_dir=out, rides_folder=folder), got)
    if job == "cell_activity_windows_late":
        late = (F.unix_micros("ingest_time") - F.floor(F.unix_micros("event_time") / 900_000_000) * 900_000_000) > 4_500_000_000
        inside = batch.ride_ops.cleanse(read_rides(spark, sf_tiny)).where(late)
        _same(spark.read.option("recursiveFileLookup", True).parquet(f"{out}/late").select(*inside.columns), inside)
