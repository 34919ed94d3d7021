"""Structured Streaming jobs over the ride, fare, word and transaction feeds.

Every job reads its feeds with ``readStream`` and declared schemas, writes
through Spark's file sink (whose commit log in the checkpoint makes a
restart neither lose nor repeat output), and runs with
``trigger(availableNow=True)``: it processes whatever has arrived, commits,
and stops, so the same job serves scheduled catch-up runs and, with another
trigger, continuous runs.

Event-time jobs take a ``close`` flag.  With ``close=True`` a call declares
the input complete: it first processes all input that waits, then appends an
end-of-input marker (see ``markers``) and runs once more.  The marker moves the
watermark past every real time, so every window, held record and open ride is
finalised.  With ``close=False`` they stay open for the next call, which resumes
from the checkpoint.  If files arrive after a feed was closed, the next call
opens it again: it starts over on the whole input in a folder of its own.

Each job function takes ``(spark, data_dir)`` plus optional ``out_dir``
(default: a fresh folder under the cluster's shared folder) and optional
source folders that override the single-file layout of ``data_dir``.  It
returns the output table as a batch DataFrame.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow import schemas
from cabflow.functions import geo
from cabflow.functions.text import ride_line
from cabflow.functions.time import floor_to, hour_start
from cabflow.operators import joins, records, rides as ride_ops
from cabflow.session import run_dir
from cabflow.sources.tables import is_folder, stream_files, stream_table, table_path
from cabflow.streaming import markers, tables

HOUR_US = 3_600_000_000
# Longer than any feed, and short enough for the end-of-input marker to pass.
FOREVER_HOURS = 24 * 36_500
FOREVER = "36500 days"


def _source(spark: SparkSession, data_dir: str, name: str, folder: str | None,
            max_files_per_trigger: int | None) -> DataFrame:
    if folder:
        return stream_files(spark, folder, schemas.TABLES[name], max_files_per_trigger=max_files_per_trigger)
    return stream_table(spark, data_dir, name, max_files_per_trigger=max_files_per_trigger)


def _input_files(spark: SparkSession, data_dir: str, feeds: dict[str, str | None]) -> str:
    """Checksum of the names of all files that the feeds hold."""
    names = [f for name, folder in feeds.items()
             for f in spark.read.schema(schemas.TABLES[name]).parquet(folder or table_path(data_dir, name)).inputFiles()]
    return hashlib.sha256("\n".join(sorted(names)).encode()).hexdigest()


def _process(spark: SparkSession, data_dir: str, out: str, table: str, close: bool, feeds: dict[str, str | None],
             result: Callable[[str, bool], DataFrame], state_partitions: int | None) -> DataFrame:
    """Run an event-time job until it has read all input that waits, then
    close it if asked to; its output table comes back.

    ``result(folder, closing)`` is the streaming result.  The marker is only
    written when nothing waits, so it can't overtake data.  Files that arrive
    while the job closes are read in the marker's own micro-batch and still count.
    """
    turn = 0
    while is_folder(spark, f"{out}/{turn}/closed"):
        closed = spark.read.parquet(f"{out}/{turn}/closed").first()
        if closed["files"] == _input_files(spark, data_dir, feeds):
            return spark.read.schema(closed["schema"]).parquet(f"{out}/{turn}/{table}")
        turn += 1
    folder = f"{out}/{turn}"

    def run(closing: bool) -> DataFrame:
        rows = result(folder, closing)
        _await(_file_sink(rows, f"{folder}/{table}", f"{folder}/checkpoints/{table}", state_partitions=state_partitions))
        return rows

    rows = run(False)
    if close:
        files = _input_files(spark, data_dir, feeds)
        run(True)
        schema = ", ".join(f"{name} {kind}" for name, kind in rows.dtypes)
        spark.createDataFrame([(files, schema)], "files string, schema string").coalesce(1).write.parquet(f"{folder}/closed")
    return spark.read.schema(rows.schema).parquet(f"{folder}/{table}")


def _await(*queries) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(f"streaming query {q.name} failed: {q.exception()}")


def state_partitions_default(spark: SparkSession) -> int:
    """State partitions for a new stream: one per core of the cluster."""
    return max(1, int(spark.sparkContext.defaultParallelism))


def _file_sink(df: DataFrame, path: str, checkpoint: str, fmt: str = "parquet", mode: str = "append",
               state_partitions: int | None = None):
    """Start a file-sink query.  A new query's state partitioning is fixed at
    its first run and kept in the checkpoint; it is set to
    ``state_partitions`` (default: one per core) for the start only, and the
    session setting is restored right after."""
    spark = df.sparkSession
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions or state_partitions_default(spark)))
    try:
        return (df.writeStream.format(fmt).outputMode(mode).option("path", path)
                .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    finally:
        spark.conf.set(key, previous)


def _marked(spark: SparkSession, stream: DataFrame, out: str, name: str, time_col: str,
            close: bool) -> DataFrame:
    """``stream`` plus its end-of-input marker source (marker written when closing)."""
    folder = f"{out}/markers/{name}"
    schema = stream.schema
    if close:
        markers.write_end_marker(spark, folder, schema, time_col)
    else:
        markers.create_marker_folder(spark, folder, schema)
    return markers.with_marker(spark, stream, folder, schema)


# ------------------------------------------------------------------ stateless

def ride_cleansing_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          rides_folder: str | None = None, max_files_per_trigger: int | None = None,
        state_partitions: int | None = None) -> DataFrame:
    """Continuously keep ride events with both ends in the box; append their
    text lines to ``lines/`` and the rows to ``rows/``.  No row is held back."""
    out = out_dir or run_dir(spark, "ride_cleansing_stream")
    rides = _source(spark, data_dir, "taxi_rides", rides_folder, max_files_per_trigger)
    kept = ride_ops.cleanse(rides).withColumn("line", ride_line())
    q_rows = _file_sink(kept, f"{out}/rows", f"{out}/checkpoints/rows", state_partitions=state_partitions)
    q_lines = _file_sink(kept.select(F.col("line").alias("value")), f"{out}/lines",
                         f"{out}/checkpoints/lines", fmt="text")
    _await(q_rows, q_lines)
    return spark.read.schema(kept.schema).parquet(f"{out}/rows")


def fraud_alert_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       transactions_folder: str | None = None,
                       max_files_per_trigger: int | None = None,
        state_partitions: int | None = None) -> DataFrame:
    """Append one alert (the account id) per transaction to the alerts table."""
    out = out_dir or run_dir(spark, "fraud_alert_stream")
    txns = _source(spark, data_dir, "account_transactions", transactions_folder, max_files_per_trigger)
    alerts = records.account_alerts(txns)
    _await(_file_sink(alerts, f"{out}/alerts", f"{out}/checkpoints/alerts", state_partitions=state_partitions))
    return spark.read.schema(alerts.schema).parquet(f"{out}/alerts")


def rides_with_fares_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            rides_folder: str | None = None, fares_folder: str | None = None,
                            state_bound: str | None = None,
                            max_files_per_trigger: int | None = None,
        state_partitions: int | None = None) -> DataFrame:
    """Stream-stream inner join of START events and fares on ``ride_id``,
    whichever arrives first.

    By default no row is dropped as late, so both sides stay in the join
    state for ever; size the state store (RocksDB) for the retained feed.
    With ``state_bound`` (say ``"36 hours"``) a START and a fare only meet
    when they arrive within that span of each other: both sides get an
    arrival-time watermark and Spark evicts rows the other side can no
    longer reach, which bounds the state.  The span must exceed the longest
    gap between a START and its fares' arrivals (corrections included).
    """
    out = out_dir or run_dir(spark, "rides_with_fares_stream")
    rides = _source(spark, data_dir, "taxi_rides", rides_folder, max_files_per_trigger)
    fares = _source(spark, data_dir, "taxi_fares", fares_folder, max_files_per_trigger)
    if state_bound:
        rides = rides.withWatermark("ingest_time", state_bound)
        fares = fares.withWatermark("ingest_time", state_bound)
    starts = rides.where(F.col("is_start"))
    fare_side = fares.select(
        F.col("ride_id").alias("f_ride_id"),
        F.col("taxi_id").alias("fare_taxi_id"), F.col("driver_id").alias("fare_driver_id"),
        "start_time", "payment_type", "tip", "tolls", "total_fare",
        F.col("ingest_time").alias("fare_ingest_time"))
    condition = starts["ride_id"] == fare_side["f_ride_id"]
    if state_bound:
        span = F.expr(f"INTERVAL {state_bound}")
        condition = condition & fare_side["fare_ingest_time"].between(
            starts["ingest_time"] - span, starts["ingest_time"] + span)
    pairs = starts.join(fare_side, condition, "inner").select(*schemas.PAIR_COLUMNS)
    _await(_file_sink(pairs, f"{out}/pairs", f"{out}/checkpoints/pairs", state_partitions=state_partitions))
    return spark.read.schema(pairs.schema).parquet(f"{out}/pairs")


# ------------------------------------------------------------------ stateful, ordered by arrival

def _arrival_clock(df: DataFrame) -> DataFrame:
    """Watermark on arrival time with no delay: each feed arrives in order."""
    return df.withWatermark("ingest_time", "0 seconds")


def rides_and_fares_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           close: bool = True, rides_folder: str | None = None,
                           fares_folder: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Pair START events with fares as they arrive, one waiting record per
    ride, which is freed as soon as it pairs.

    Records are applied per ride in order of arrival once both feeds have got
    past them, so the pairs do not depend on how the feeds were cut into
    micro-batches.  Open records are rows of a table.
    """
    rides = _source(spark, data_dir, "taxi_rides", rides_folder, max_files_per_trigger)
    fares = _source(spark, data_dir, "taxi_fares", fares_folder, max_files_per_trigger)
    starts, paid = joins.tagged_starts(rides), joins.tagged_fares(fares)
    ends = rides.where(~F.col("is_start")).select(
        *[F.col(f.name) if f.name in ("ride_id", "ingest_time") else F.lit(0).alias("side") if f.name == "side"
          else F.lit(None).cast(f.dataType).alias(f.name) for f in starts.schema.fields])
    pair = schemas.PAIRS
    return tables.fold(spark, starts.union(ends).union(paid), out_dir or run_dir(spark, "rides_and_fares_stream"),
                       {"result": pair, "open": starts.schema, "arrived": schemas.ARRIVED}, tables.pair_step, close)


def control_suppression_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                               close: bool = True, data_folder: str | None = None,
                               control_folder: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Pass data keys as they arrive unless a control record of the same key
    arrived at or before them.

    Of the control feed only the time at which each key was first blocked is
    kept.  A data record is decided once the control feed has got past it.
    """
    data = _source(spark, data_dir, "data_words", data_folder, max_files_per_trigger)
    control = _source(spark, data_dir, "control_words", control_folder, max_files_per_trigger)
    rows = data.withColumn("side", F.lit(0)).union(control.withColumn("side", F.lit(1)))
    word = schemas.KEYED_WORDS
    return tables.fold(spark, rows, out_dir or run_dir(spark, "control_suppression_stream"),
                       {"result": word, "held": word, "blocked": T.StructType(word.fields[1:]), "arrived": schemas.ARRIVED},
                       tables.suppress_step, close)


def long_ride_alerts_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            close: bool = True, limit_minutes: int = 120, open_hours: int | None = None,
                            retention_days: int | None = None, rides_folder: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Continuously alert on rides longer than ``limit_minutes`` or with no END.

    A ride with both events is decided as soon as both have arrived; a ride
    with no END alerts at the end of input (``close=True``).  Two settings bound
    the state at the price of a wrong alert where an event comes later still:
    ``open_hours`` after its start a ride alerts as never ended, and after
    ``retention_days`` it is forgotten.  The state is a table with a row per ride.
    """
    rides = _source(spark, data_dir, "taxi_rides", rides_folder, max_files_per_trigger)
    event = F.struct("ingest_time", "event_time")
    rows = rides.where("ride_id IS NOT NULL AND ingest_time IS NOT NULL AND event_time IS NOT NULL").select(
        "ride_id", F.when(F.col("is_start"), event).alias("s"), F.when(~F.coalesce("is_start", F.lit(False)), event).alias("e"),
        F.lit(False).alias("done"))
    alert = T.StructType([T.StructField("ride_id", T.LongType()), T.StructField("start_time", T.TimestampType()),
                          T.StructField("end_time", T.TimestampType())])
    return tables.fold(spark, rows, out_dir or run_dir(spark, "long_ride_alerts_stream"),
                       {"result": alert, "rides": rows.schema, "arrived": schemas.ARRIVED},
                       tables.long_ride_step(limit_minutes, open_hours, retention_days), close)


# ------------------------------------------------------------------ event-time windows

def cell_activity_windows(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          close: bool = True, window_minutes: int = 15, lateness: str | None = None,
                          rides_folder: str | None = None,
                          max_files_per_trigger: int | None = None,
        state_partitions: int | None = None) -> DataFrame:
    """Pick-ups and drop-offs per grid cell in event-time windows, appended
    as each window closes.

    Two chained streaming aggregations: distinct (window, cell, kind, ride),
    then counts per (window, cell).  By default no row is too late, and all
    windows close with the input.  With ``lateness`` a window closes once event
    time is that far past it, which bounds the state but ignores later rows.
    """
    out = out_dir or run_dir(spark, "cell_activity_windows")

    def result(out: str, closing: bool) -> DataFrame:
        rides = _source(spark, data_dir, "taxi_rides", rides_folder, None if closing else max_files_per_trigger)
        rides = _marked(spark, rides, out, "rides", "event_time", closing).withWatermark("event_time", lateness or FOREVER)
        kept = markers.keep(rides, "event_time", ride_ops.both_ends_in_box() & F.col("ride_id").isNotNull())
        cell = F.when(F.col("is_start"), geo.cell_of("start_lon", "start_lat")).otherwise(
            geo.cell_of("end_lon", "end_lat"))
        width = f"{window_minutes} minutes"
        distinct = (kept.select(F.window("event_time", width).alias("w"), cell.alias("cell"), "is_start", "ride_id")
                    .groupBy("w", "cell", "is_start", "ride_id").count())
        counts = (distinct.groupBy(F.window(F.window_time("w"), width).alias("w"), "cell")
                  .agg(F.sum(F.col("is_start").cast("long")).alias("pickups"),
                       F.sum((~F.col("is_start")).cast("long")).alias("dropoffs")))
        result = counts.select(F.col("w.start").alias("window_start"), "cell",
                               F.col("pickups").cast("long").alias("pickups"),
                               F.col("dropoffs").cast("long").alias("dropoffs"))
        return result

    return _process(spark, data_dir, out, "windows", close, {"taxi_rides": rides_folder}, result, state_partitions)


def cell_activity_windows_late(spark: SparkSession, data_dir: str, out_dir: str | None = None, close: bool = True,
                               window_minutes: int = 15, lateness_minutes: int = 60, rides_folder: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Pick-ups and drop-offs per grid cell and window, and what came too late
    to be counted: ``late_pickups`` and ``late_dropoffs`` are rides that only late
    rows bring.

    A window closes ``lateness_minutes`` after its end; its counts are then
    appended to ``result``.  A row that arrives later goes to ``late`` whole, once
    for every time it is in the feed.
    """
    out = out_dir or run_dir(spark, "cell_activity_windows_late")
    width = window_minutes * 60

    def placed(rides: DataFrame) -> DataFrame:
        cell = F.when(F.col("is_start"), geo.cell_of("start_lon", "start_lat")).otherwise(geo.cell_of("end_lon", "end_lat"))
        return ride_ops.cleanse(rides).withColumns({"window_start": floor_to("event_time", width), "cell": cell})

    rows = placed(_source(spark, data_dir, "taxi_rides", rides_folder, max_files_per_trigger))
    keys = rows.select("window_start", "cell", "is_start", "ride_id")
    counts = T.StructType([*keys.schema.fields[:2], T.StructField("pickups", T.LongType()), T.StructField("dropoffs", T.LongType())])
    on_time = tables.fold(spark, rows, out, {"result": counts, "late": rows.schema, "open": keys.schema, "arrived": schemas.ARRIVED},
                          tables.window_step(width, lateness_minutes * 60), close, also=("late",))
    late = tables.appended(spark, out, "late", rows.schema).select(*keys.columns).distinct()
    feed = placed(spark.read.schema(schemas.TAXI_RIDES).parquet(rides_folder or table_path(data_dir, "taxi_rides")))
    closes = F.col("window_start") + F.make_dt_interval(secs=F.lit(width + lateness_minutes * 60))
    # Late rows are few, so the counted ones are looked up among the feed's.
    missed = late.join(feed.where(F.col("ingest_time") <= closes), keys.columns, "left_anti").groupBy("window_start", "cell").agg(
        F.count_if("is_start").alias("late_pickups"), F.count_if(~F.col("is_start")).alias("late_dropoffs"))
    places = on_time.select("window_start", "cell", "pickups", "dropoffs", F.lit(0).alias("late_pickups"), F.lit(0).alias("late_dropoffs"))
    places = places.union(late.select("window_start", "cell", *[F.lit(0)] * 4).distinct()).union(
        missed.select("window_start", "cell", F.lit(0), F.lit(0), "late_pickups", "late_dropoffs"))
    return places.groupBy("window_start", "cell").agg(
        *[F.sum(c).alias(c) for c in ("pickups", "dropoffs", "late_pickups", "late_dropoffs")])


def cab_status_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None, rides_folder: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """A live board with a row per cab: ``occupied`` or free, ``since`` when and
    where, from its newest event.

    Newest is the latest in event time; at one time an END comes after a START, then
    the greater ride and the later arrival.  Order of arrival doesn't matter.
    """
    out = out_dir or run_dir(spark, "cab_status_stream")
    rides = _source(spark, data_dir, "taxi_rides", rides_folder, max_files_per_trigger)
    own = [F.when(F.col("is_start"), F.col(f"start_{c}")).otherwise(F.col(f"end_{c}")).alias(c) for c in ("lon", "lat")]
    rows = rides.select(F.col("taxi_id").alias("key"), F.struct(
        F.col("event_time").alias("since"), (~F.col("is_start")).alias("free"), "ride_id", "ingest_time", "driver_id", *own).alias("event"))
    tables.fold(spark, rows, out, {"result": schemas.ARRIVED, "board": rows.schema, "arrived": schemas.ARRIVED}, tables.newest_step, False)
    return tables.latest(spark, out, "board", rows.schema).select(
        F.col("key").alias("taxi_id"), (~F.col("event.free")).alias("occupied"), "event.since", "event.ride_id", "event.driver_id",
        "event.lon", "event.lat")


def hourly_tips_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       close: bool = True, fares_folder: str | None = None,
                       max_files_per_trigger: int | None = None,
        state_partitions: int | None = None) -> DataFrame:
    """Each hour's top-tipped driver from the fare stream, appended when the
    input is closed.

    Three chained streaming aggregations: the latest fare of each ride, tips
    per hour and driver, and each hour's top driver.  A correction may move a
    ride to another hour, however late, so no hour is final before the input is;
    until then the state holds one short row per ride.
    """
    out = out_dir or run_dir(spark, "hourly_tips_stream")

    def result(out: str, closing: bool) -> DataFrame:
        fares = _source(spark, data_dir, "taxi_fares", fares_folder, None if closing else max_files_per_trigger)
        fares = _marked(spark, fares, out, "fares", "start_time", closing).withWatermark("start_time", FOREVER)
        fares = markers.keep(fares, "start_time", F.col("ride_id").isNotNull())
        whole = F.window("start_time", FOREVER).alias("w")
        latest = (fares.groupBy(whole, "ride_id")
                  .agg(F.max_by(F.struct("driver_id", "tip", "start_time"), F.col("ingest_time")).alias("f")))
        again = F.window(F.window_time("w"), FOREVER).alias("w")
        per_driver = (latest.groupBy(again, hour_start("f.start_time").alias("hour_start"),
                                     F.col("f.driver_id").alias("driver_id"))
                      .agg(F.sum(F.col("f.tip").cast("double")).alias("total_tips")))
        best = (per_driver.where(F.col("total_tips").isNotNull()).groupBy(again, "hour_start")
                .agg(F.max(F.struct("total_tips", (-F.col("driver_id")).alias("neg_driver"))).alias("b")))
        result = best.select("hour_start", (-F.col("b.neg_driver")).alias("driver_id"),
                             F.col("b.total_tips").alias("total_tips"))
        return result

    return _process(spark, data_dir, out, "hours", close, {"taxi_fares": fares_folder}, result, state_partitions)
