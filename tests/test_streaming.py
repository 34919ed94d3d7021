"""Streaming jobs equal their batch counterparts, across micro-batches and
across a stop and restart from the checkpoint."""

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from cabflow import schemas
from cabflow.plans import batch
from cabflow.streaming import jobs


def _split_feed(src_dir, name, dest, cuts):
    """Write table ``name`` as part files cut by arrival time (in order)."""
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    col = "txn_time" if name == "account_transactions" else "ingest_time"
    bounds = [None, *cuts, None]
    paths = []
    for i in range(len(bounds) - 1):
        part = table
        if bounds[i] is not None:
            part = part.filter(pc.greater_equal(part[col], pa.scalar(bounds[i], part[col].type)))
        if bounds[i + 1] is not None:
            part = part.filter(pc.less(part[col], pa.scalar(bounds[i + 1], part[col].type)))
        path = os.path.join(dest, f"part-{i:04d}.parquet")
        paths.append((path, part))
    return paths


def _feed(src_dir, name, cuts, upto):
    folder = tempfile.mkdtemp(prefix=f"feed-{name}-")
    parts = _split_feed(src_dir, name, folder, cuts)
    for path, part in parts[:upto]:
        pq.write_table(part, path)
    return folder, parts


def _release(parts, start):
    for path, part in parts[start:]:
        pq.write_table(part, path)


CUTS = ["2020-01-10", "2020-01-20"]


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _cuts():
    return [dt.datetime.fromisoformat(c).replace(tzinfo=dt.timezone.utc) for c in CUTS]


def test_cleansing_stream_restart(spark, sf_tiny):
    folder, parts = _feed(sf_tiny, "taxi_rides", _cuts(), 2)
    out = tempfile.mkdtemp(prefix="out-")
    jobs.ride_cleansing_stream(spark, sf_tiny, out_dir=out, rides_folder=folder, max_files_per_trigger=1)
    _release(parts, 2)
    got = jobs.ride_cleansing_stream(spark, sf_tiny, out_dir=out, rides_folder=folder, max_files_per_trigger=1)
    _same(got, batch.ride_cleansing_job(spark, sf_tiny))
    lines = spark.read.text(f"{out}/lines")
    assert lines.count() == got.count()


def test_fraud_alert_stream_restart(spark, sf_tiny):
    folder, parts = _feed(sf_tiny, "account_transactions", _cuts(), 1)
    out = tempfile.mkdtemp(prefix="out-")
    jobs.fraud_alert_stream(spark, sf_tiny, out_dir=out, transactions_folder=folder)
    _release(parts, 1)
    got = jobs.fraud_alert_stream(spark, sf_tiny, out_dir=out, transactions_folder=folder)
    assert sorted(r[0] for r in got.collect()) == sorted(
        r[0] for r in spark.read.parquet(f"{sf_tiny}/account_transactions.parquet").select("account_id").collect())


def test_rides_with_fares_stream_restart(spark, sf_tiny):
    rides, r_parts = _feed(sf_tiny, "taxi_rides", _cuts(), 1)
    fares, f_parts = _feed(sf_tiny, "taxi_fares", _cuts(), 2)
    out = tempfile.mkdtemp(prefix="out-")
    jobs.rides_with_fares_stream(spark, sf_tiny, out_dir=out, rides_folder=rides, fares_folder=fares)
    _release(r_parts, 1)
    _release(f_parts, 2)
    got = jobs.rides_with_fares_stream(spark, sf_tiny, out_dir=out, rides_folder=rides, fares_folder=fares)
    _same(got, batch.rides_with_fares(spark, sf_tiny))


@pytest.mark.parametrize("job,batch_job,feeds", [
    ("rides_and_fares_stream", "rides_and_fares_job", [("taxi_rides", "rides_folder"), ("taxi_fares", "fares_folder")]),
    ("control_suppression_stream", "control_suppression_job",
     [("data_words", "data_folder"), ("control_words", "control_folder")]),
    ("long_ride_alerts_stream", "long_ride_alerts", [("taxi_rides", "rides_folder")]),
    ("cell_activity_windows", None, [("taxi_rides", "rides_folder")]),
    ("hourly_tips_stream", "hourly_tips", [("taxi_fares", "fares_folder")]),
])
def test_event_time_stream_restart_equals_batch(spark, sf_tiny, job, batch_job, feeds):
    out = tempfile.mkdtemp(prefix="out-")
    folders, parts = {}, []
    for name, arg in feeds:
        folder, p = _feed(sf_tiny, name, _cuts(), 2)
        folders[arg] = folder
        parts.append(p)
    getattr(jobs, job)(spark, sf_tiny, out_dir=out, close=False, max_files_per_trigger=1, **folders)
    for p in parts:
        _release(p, 2)
    got = getattr(jobs, job)(spark, sf_tiny, out_dir=out, close=True, max_files_per_trigger=1, **folders)
    if batch_job is None:
        expected = _cell_windows_batch(spark, sf_tiny)
    else:
        expected = getattr(batch, batch_job)(spark, sf_tiny)
    _same(got.select(*expected.columns), expected)


def _cell_windows_batch(spark, data_dir):
    from pyspark.sql import functions as F
    from cabflow.functions import geo
    from cabflow.functions.time import floor_to
    from cabflow.operators import rides as ride_ops
    from cabflow.sources.tables import read_rides
    kept = ride_ops.cleanse(read_rides(spark, data_dir))
    cell = F.when(F.col("is_start"), geo.cell_of("start_lon", "start_lat")).otherwise(
        geo.cell_of("end_lon", "end_lat"))
    return (kept.select(floor_to("event_time", 900).alias("window_start"), cell.alias("cell"), "is_start", "ride_id")
            .groupBy("window_start", "cell")
            .agg(F.countDistinct(F.when(F.col("is_start"), F.col("ride_id"))).alias("pickups"),
                 F.countDistinct(F.when(~F.col("is_start"), F.col("ride_id"))).alias("dropoffs")))


def test_bounded_join_state_equals_batch_when_the_bound_covers_the_feed(spark, sf_tiny):
    rides, r_parts = _feed(sf_tiny, "taxi_rides", _cuts(), 3)
    fares, f_parts = _feed(sf_tiny, "taxi_fares", _cuts(), 3)
    out = tempfile.mkdtemp(prefix="out-")
    got = jobs.rides_with_fares_stream(spark, sf_tiny, out_dir=out, rides_folder=rides, fares_folder=fares,
                                       state_bound="40 hours", max_files_per_trigger=1)
    _same(got, batch.rides_with_fares(spark, sf_tiny))


@pytest.mark.parametrize("job,batch_job", [("control_suppression_stream", "control_suppression_job"),
                                           ("ride_cleansing_stream", "ride_cleansing_job"),
                                           ("rides_with_fares_stream", "rides_with_fares")])
def test_streams_equal_batch_on_odd_rows(spark, odd_dir, job, batch_job):
    got = getattr(jobs, job)(spark, odd_dir, out_dir=tempfile.mkdtemp(prefix="out-"))
    expected = getattr(batch, batch_job)(spark, odd_dir)
    _same(got.select(*expected.columns), expected)


@pytest.mark.parametrize("job,batch_job,tables", [
    ("rides_and_fares_stream", "rides_and_fares_job", ["taxi_rides", "taxi_fares"]),
    ("control_suppression_stream", "control_suppression_job", ["data_words", "control_words"]),
    ("long_ride_alerts_stream", "long_ride_alerts", ["taxi_rides"]),
    ("cell_activity_windows", None, ["taxi_rides"]),
    ("hourly_tips_stream", "hourly_tips", ["taxi_fares"]),
    ("ride_cleansing_stream", "ride_cleansing_job", ["taxi_rides"]),
])
def test_closed_streams_equal_batch_and_reopen_for_new_files(spark, sf_tiny, job, batch_job, tables):
    """Default arguments, several part files with one per trigger, and more
    files after a finished run."""
    data, out, held = tempfile.mkdtemp(prefix="tables-"), tempfile.mkdtemp(prefix="out-"), []
    for name in tables:
        table, folder = pq.read_table(os.path.join(sf_tiny, f"{name}.parquet")), os.path.join(data, f"{name}.parquet")
        os.mkdir(folder)
        size = -(-len(table) // 5)
        parts = [(os.path.join(folder, f"part-{i}.parquet"), table.slice(i * size, size)) for i in range(5)]
        _release(parts[:4], 0)
        held.append(parts[4:])
    first = getattr(jobs, job)(spark, data, out_dir=out, max_files_per_trigger=1)
    _same(first, _expected(spark, data, batch_job).select(*first.columns))
    for parts in held:
        _release(parts, 0)
    got = getattr(jobs, job)(spark, data, out_dir=out, max_files_per_trigger=1)
    again = getattr(jobs, job)(spark, data, out_dir=out)
    assert again.count() == got.count()
    _same(got, _expected(spark, sf_tiny, batch_job).select(*got.columns))


def _expected(spark, data_dir, batch_job):
    return getattr(batch, batch_job)(spark, data_dir) if batch_job else _cell_windows_batch(spark, data_dir)


def _ride(ride, start, minute, arrival):
    """A made-up ride event inside the city."""
    at = dt.datetime(2020, 1, 5, tzinfo=dt.timezone.utc)
    return {"ride_id": ride, "is_start": start, "event_time": at + dt.timedelta(minutes=minute), "start_lon": -73.9,
            "start_lat": 40.7, "end_lon": -73.95, "end_lat": 40.75, "passenger_cnt": 1, "taxi_id": 1, "driver_id": 1,
            "ingest_time": at + dt.timedelta(hours=arrival)}


def _table(spark, folder, name, rows):
    schema = schemas.TABLES[name]
    columns = [f.name for f in schema.fields]
    spark.createDataFrame([tuple(r[c] for c in columns) for r in rows], schema).coalesce(1).write.mode("append").parquet(
        os.path.join(folder, f"{name}.parquet"))


def test_events_that_come_days_late_still_count(spark):
    data = tempfile.mkdtemp(prefix="late-")
    for rows in ([_ride(1, True, 0, 0), _ride(2, True, 10, 1)], [_ride(3, True, 5000, 90)],
                 [_ride(1, False, 60, 120), _ride(4, True, 20, 121)]):
        _table(spark, data, "taxi_rides", rows)
    alerts = jobs.long_ride_alerts_stream(spark, data, max_files_per_trigger=1)
    _same(alerts, batch.long_ride_alerts(spark, data))
    assert sorted(r["ride_id"] for r in alerts.collect()) == [2, 3, 4]
    _same(jobs.cell_activity_windows(spark, data, max_files_per_trigger=1), _cell_windows_batch(spark, data))


def test_long_rides_alert_once_and_keep_a_row_per_ride(spark):
    data, out = tempfile.mkdtemp(prefix="long-"), tempfile.mkdtemp(prefix="out-")

    def alerts(**settings):
        found = jobs.long_ride_alerts_stream(spark, data, out_dir=out, close=False, **settings)
        return sorted((r["ride_id"], r["end_time"] is None) for r in found.collect())

    _table(spark, data, "taxi_rides", [_ride(1, True, 0, 0), _ride(1, False, 121, 3), _ride(2, True, 0, 0), _ride(3, True, 0, 0)])
    assert alerts() == [(1, False)]
    _table(spark, data, "taxi_rides", [_ride(1, False, 130, 4), _ride(2, False, 120, 5), _ride(4, True, 280, 5)])
    assert alerts(open_hours=4) == [(1, False), (3, True)]
    state = spark.read.parquet(f"{out}/state/{max(os.listdir(f'{out}/state'))}/rides")
    assert sorted((r["ride_id"], r["done"]) for r in state.collect()) == [(1, True), (2, True), (3, True), (4, False)]


def test_a_fare_corrected_into_another_hour_counts_once(spark):
    data, at = tempfile.mkdtemp(prefix="late-"), dt.datetime(2020, 1, 5, 9, 59, tzinfo=dt.timezone.utc)
    fare = {"ride_id": 1, "taxi_id": 1, "driver_id": 1, "payment_type": "CARD", "tolls": 0.0, "total_fare": 9.0}
    for tip, minutes in ((2.0, 0), (3.0, 1)):
        _table(spark, data, "taxi_fares", [fare | {"tip": tip, "start_time": at + dt.timedelta(minutes=minutes),
                                                   "ingest_time": at + dt.timedelta(hours=1 + 50 * minutes)}])
    got = jobs.hourly_tips_stream(spark, data, max_files_per_trigger=1)
    assert [(r["hour_start"].minute, r["total_tips"]) for r in got.collect()] == [(0, 3.0)]
    _same(got, batch.hourly_tips(spark, data))
