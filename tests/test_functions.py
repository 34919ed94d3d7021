"""Column functions: box, grid, distances, headings, routes, text and tokens."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow.functions import geo, text
from cabflow.functions.time import epoch_millis, hour_start, utc_day, utc_hour_of_day

POINTS = T.StructType([T.StructField("lon", T.FloatType()), T.StructField("lat", T.FloatType())])
TRIPS = T.StructType([T.StructField(c, T.FloatType()) for c in ("lon1", "lat1", "lon2", "lat2")])


def _one(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_box_edges_follow_float_widening(spark):
    rows = [(-73.7, 40.75), (-74.05, 40.75), (-73.9, 40.5), (-73.9, 41.0), (float("nan"), 40.75),
            (None, 40.75), (-73.9947, 40.750626), (0.0, 90.0)]
    assert _one(spark, rows, POINTS, geo.in_box("lon", "lat")) == [False, False, True, True, False, False,
                                                                     True, False]


def test_cell_and_centre_of_a_known_point(spark):
    df = spark.createDataFrame([(-73.9947, 40.750626)], POINTS)
    row = df.select(geo.cell_of("lon", "lat").alias("c")).select(
        "c", geo.cell_center_lon("c").alias("x"), geo.cell_center_lat("c").alias("y")).first()
    assert row["c"] == 49789
    assert row["x"] == pytest.approx(-73.9947, abs=1e-4)
    assert row["y"] == pytest.approx(40.750626, abs=1e-4)


def test_cell_has_no_range_check_and_nulls_unusable_points(spark):
    rows = [(-73.9, 40.5), (0.0, 0.0), (float("nan"), 40.7), (None, 40.7)]
    cells = _one(spark, rows, POINTS, geo.cell_of("lon", "lat"))
    assert cells[0] == 107 + 250 * 400          # latitude 40.5 is row 400
    assert cells[1] == 52892 + 250 * 32800      # (0, 0) far outside the grid
    assert cells[2] is None and cells[3] is None


def test_every_centre_maps_back_to_its_cell(spark):
    cells = spark.range(0, 100_000).select(F.col("id").cast("int").alias("cell"))
    back = cells.select("cell", geo.cell_of(geo.cell_center_lon("cell"), geo.cell_center_lat("cell")).alias("b"))
    assert back.where(F.col("cell") != F.col("b")).count() == 0


def test_distances(spark):
    rows = [(-74.0, 40.75, -74.0, 40.875), (-74.0, 40.75, -73.875, 40.75), (None, 40.0, -74.0, 40.0)]
    ref = _one(spark, rows, TRIPS, geo.distance_km("lon1", "lat1", "lon2", "lat2"))
    cor = _one(spark, rows, TRIPS, geo.distance_km("lon1", "lat1", "lon2", "lat2", corrected=True))
    assert ref[0] == pytest.approx(13.78125, abs=1e-6) and cor[0] == pytest.approx(13.78125, abs=1e-6)
    assert ref[1] == pytest.approx(13.724598, abs=1e-6)
    assert cor[1] == pytest.approx(10.440192, abs=1e-6)
    assert ref[2] is None and cor[2] is None


def test_established_headings_including_signed_zero(spark):
    lat = 40.75
    rows = [(-74.0, lat, -73.9, lat), (-74.0, lat, -74.0, lat - 0.1), (-74.0, lat, -74.1, lat),
            (-74.0, lat, -74.0, lat + 0.1), (-74.0, lat, -74.0, lat)]
    assert _one(spark, rows, TRIPS, geo.heading("lon1", "lat1", "lon2", "lat2")) == [359, 89, 179, 269, 359]


def test_corrected_headings(spark):
    lat = 40.75
    rows = [(-74.0, lat, -73.9, lat), (-74.0, lat, -74.0, lat - 0.1), (-74.0, lat, -74.1, lat),
            (-74.0, lat, -74.0, lat + 0.1), (-74.0, lat, -74.0, lat)]
    assert _one(spark, rows, TRIPS, geo.heading_corrected("lon1", "lat1", "lon2", "lat2")) == [0, 90, 180, 270,
                                                                                               None]


def _cell_point(x, y):
    """A point well inside grid cell (x, y)."""
    return (-(74.05 - 0.0014 * x - 0.0007), 41.0 - 0.00125 * y - 0.000625)


ROUTES = [
    ((0, 0), (0, 0), [0], [0]),
    ((2, 0), (0, 0), [0, 1, 2], [0, 1, 2]),
    ((0, 2), (0, 0), [500, 250, 0], [500, 250, 0]),
    ((0, 0), (2, 2), [0, 251, 502], [0, 251, 502]),
    ((0, 1), (1, 0), [250, 2], [250, 1]),
    ((0, 2), (2, 0), [500, 252, 2], [500, 251, 2]),
]


@pytest.mark.parametrize("a,b,walk,corrected", ROUTES)
def test_routes(spark, a, b, walk, corrected):
    row = (*_cell_point(*a), *_cell_point(*b))
    df = spark.createDataFrame([row], TRIPS)
    got = df.select(geo.route_cells_walk("lon1", "lat1", "lon2", "lat2").alias("w"),
                    geo.route_cells_corrected("lon1", "lat1", "lon2", "lat2").alias("c")).first()
    assert list(got["w"]) == walk
    assert list(got["c"]) == corrected


def test_corrected_routes_are_connected_and_reach_both_ends(spark, sf_small):
    # Each step moves to one of the eight neighbouring cells (diagonal where
    # the line passes a cell corner) and the chain joins the two end cells.
    from cabflow.operators.cells import route_trips
    from cabflow.sources.tables import read_rides
    trips = route_trips(read_rides(spark, sf_small))
    routes = trips.select(geo.route_cells_corrected("start_lon", "start_lat", "end_lon", "end_lat").alias("r"),
                          geo.cell_of("start_lon", "start_lat").alias("a"),
                          geo.cell_of("end_lon", "end_lat").alias("b"))
    steps = F.expr("zip_with(slice(r, 1, size(r) - 1), slice(r, 2, size(r)), (p, q) -> "
                   "greatest(abs(q % 250 - p % 250), abs((q - q % 250) div 250 - (p - p % 250) div 250)))")
    bad = routes.where(
        F.exists(steps, lambda d: d != 1)
        | ~(((F.col("r")[0] == F.col("a")) & (F.element_at("r", -1) == F.col("b")))
            | ((F.col("r")[0] == F.col("b")) & (F.element_at("r", -1) == F.col("a")))))
    assert bad.count() == 0


def test_walk_on_rising_rows_equals_corrected_route(spark):
    # Where rows climb the established walk has no fault, so it must agree.
    import random
    rnd = random.Random(5)
    rows = []
    for _ in range(300):
        x1, y1 = rnd.randrange(0, 240), rnd.randrange(0, 390)
        rows.append((*_cell_point(x1, y1), *_cell_point(x1 + rnd.randrange(0, 10), y1 + rnd.randrange(0, 10))))
    df = spark.createDataFrame(rows, TRIPS).select(
        geo.route_cells_walk("lon1", "lat1", "lon2", "lat2").alias("w"),
        geo.route_cells_corrected("lon1", "lat1", "lon2", "lat2").alias("c"))
    assert df.where(F.col("w") != F.col("c")).count() == 0


def test_instant_text_groups_fraction_by_three(spark):
    schema = T.StructType([T.StructField("t", T.TimestampType())])
    utc = dt.timezone.utc
    rows = [(dt.datetime(2020, 1, 1, 12, 0, 0, tzinfo=utc),), (dt.datetime(2020, 1, 1, 12, 0, 0, 250000, tzinfo=utc),),
            (dt.datetime(2020, 1, 1, 12, 0, 0, 123456, tzinfo=utc),), (dt.datetime(1969, 12, 31, 23, 59, 59, tzinfo=utc),),
            (None,)]
    assert _one(spark, rows, schema, text.instant_text("t")) == [
        "2020-01-01T12:00:00Z", "2020-01-01T12:00:00.250Z", "2020-01-01T12:00:00.123456Z",
        "1969-12-31T23:59:59Z", None]


def test_ride_and_fare_lines(spark):
    from cabflow import schemas
    utc = dt.timezone.utc
    t = dt.datetime(2020, 1, 1, 12, 0, tzinfo=utc)
    rides = spark.createDataFrame([(7, True, t, -73.9947, 40.750626, 0.0, None, 2, 1, 3, t)], schemas.TAXI_RIDES)
    assert rides.select(text.ride_line()).first()[0] == "7,START,2020-01-01T12:00:00Z,-73.9947,40.750626,0.0,null,2,1,3"
    fares = spark.createDataFrame([(7, 1, 3, t, "CARD", 1.5, 0.0, 1.0e7, t)], schemas.TAXI_FARES)
    assert fares.select(text.fare_line()).first()[0] == "7,1,3,2020-01-01T12:00:00Z,CARD,1.5,0.0,1.0E7"


def test_person_line(spark):
    schema = "age int, name string"
    assert _one(spark, [(21, "ghi"), (30, None), (18, " a  b ")], schema, text.person_line()) == [
        "Person{age=21, name='ghi'}", "Person{age=30, name='null'}", "Person{age=18, name=' a  b '}"]


def test_space_tokens(spark):
    rows = [("a  b  ",), (" a",), ("",), ("   ",), (None,), ("x\ty z",)]
    got = _one(spark, rows, "v string", text.space_tokens("v"))
    assert [None if g is None else list(g) for g in got] == [
        ["a", "", "b"], ["", "a"], [""], [], None, ["x\ty", "z"]]


def test_time_helpers_are_utc(spark):
    schema = T.StructType([T.StructField("t", T.TimestampType())])
    t = dt.datetime(2020, 1, 1, 23, 59, 59, 999500, tzinfo=dt.timezone.utc)
    row = spark.createDataFrame([(t,)], schema).select(
        epoch_millis("t"), hour_start("t"), utc_day("t"), utc_hour_of_day("t")).first()
    assert row[0] == 1577923199999
    assert row[1].replace(tzinfo=None) == dt.datetime(2020, 1, 1, 23, 0)
    assert row[2] == dt.date(2020, 1, 1)
    assert row[3] == 23


def test_sample_points_are_repeatable_and_inside(spark, sf_small):
    from cabflow.plans import batch
    a = batch.sample_locations(spark, sf_small, seed=3)
    b = batch.sample_locations(spark, sf_small, seed=3).repartition(5)
    c = batch.sample_locations(spark, sf_small, seed=4)
    assert a.exceptAll(b).count() == 0
    assert a.join(c, ["ride_id", "event_time", "sample_lon", "sample_lat"]).count() < a.count() // 100
    assert a.where(~geo.in_box("sample_lon", "sample_lat")).count() == 0
