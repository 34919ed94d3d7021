"""Batch jobs: each reads the feeds under ``data_dir`` and returns its result.

Every function takes ``(spark, data_dir)`` and returns a DataFrame.  Jobs
whose product is a written artefact (text lines, a merged table, a
quarantine) write it under a fresh folder of the cluster's shared folder
(``spark.checkpoint.dir``) or under ``out_dir`` when given, and return the
rows they wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.operators import cells, dispatch, fares as fare_ops, forecast, graph, joins, learn, records
from cabflow.operators import reports, rides as ride_ops, sessions, sharing, trips
from cabflow.functions.text import fare_line, ride_line
from cabflow.functions.geo import curve_place, distance_km, heading, heading_corrected
from cabflow.functions.zones import Zone
from cabflow.schemas import FARE_COLUMNS, PAIR_COLUMNS, RIDE_COLUMNS
from cabflow.session import run_dir
from cabflow.sources import sinks
from cabflow.sources.lines import parse_ride_lines, read_lines
from cabflow.sources.tables import (read_control_words, read_data_words, read_fares, read_persons,
                                    read_rides, read_text_lines, read_transactions)

# The fixed point used by the distance-to-point report (lon, lat).
FIXED_POINT = (-73.9947, 40.750626)
# Default origin and span of the bounded fare read.
FARES_ORIGIN = dt.datetime(2020, 1, 1, 12, 0, 0, tzinfo=dt.timezone.utc)
FARES_SPAN = dt.timedelta(hours=24)
SAMPLE_SEED = 42
# Corners (lon, lat) of the zone whose traffic is counted.
CHARGED_ZONE = [(-74.03125, 40.6875), (-73.96875, 40.71875), (-73.9375, 40.8125), (-73.96875, 40.78125), (-74.0, 40.8125)]


def _out(spark: SparkSession, name: str, out_dir: str | None) -> str:
    return out_dir or run_dir(spark, name)


def _written_with_lines(spark: SparkSession, rows: DataFrame, line, out: str) -> DataFrame:
    """Store ``rows`` once and write ``line``, a column or its name, as text
    lines from what was stored."""
    table = sinks.materialize(spark, rows, f"{out}/rows")
    sinks.write_lines(table.select((F.col(line) if isinstance(line, str) else line).alias("line")), "line", f"{out}/lines")
    return table


# ---------------------------------------------------------------- jobs with outputs

def ride_cleansing_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keep ride events with both endpoints in the city box; write them as text lines."""
    out = _out(spark, "ride_cleansing", out_dir)
    kept = ride_ops.with_ride_line(ride_ops.cleanse(read_rides(spark, data_dir)))
    return _written_with_lines(spark, kept, "line", out)


def rides_and_fares_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Pair each START with a fare, one waiting record per ride; write
    ``<ride / fare>`` lines."""
    out = _out(spark, "rides_and_fares", out_dir)
    pairs = joins.pair_once(read_rides(spark, data_dir), read_fares(spark, data_dir))
    line = F.concat(F.lit("<"), ride_line(), F.lit(" / "),
                    fare_line(taxi_id="fare_taxi_id", driver_id="fare_driver_id"), F.lit(">"))
    table = sinks.materialize(spark, pairs, f"{out}/pairs")
    sinks.write_lines(table.select(line.alias("line")), "line", f"{out}/lines")
    return table.select(*PAIR_COLUMNS)


def control_suppression_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Pass data keys unless the control stream blocked them earlier; write survivors."""
    out = _out(spark, "control_suppression", out_dir)
    survivors = joins.suppress_blocked(read_data_words(spark, data_dir), read_control_words(spark, data_dir))
    return _written_with_lines(spark, survivors, F.coalesce("value", F.lit("null")), out)


def adult_filter_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keep persons aged 18 or more; write each as ``Person{age=.., name='..'}``."""
    out = _out(spark, "adult_filter", out_dir)
    adults = records.filter_adults(read_persons(spark, data_dir))
    return _written_with_lines(spark, adults, "line", out)


def word_split_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split every line into space-separated tokens; write one token per line."""
    out = _out(spark, "word_split", out_dir)
    tokens = records.tokenize(read_text_lines(spark, data_dir))
    return _written_with_lines(spark, tokens, "token", out)


def export_fare_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every fare as one comma-separated text line."""
    out = _out(spark, "fare_lines", out_dir)
    lines = fare_ops.fare_lines(read_fares(spark, data_dir))
    return _written_with_lines(spark, lines, "line", out)


def ingest_ride_events(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load ride events; quarantine rows with a null or NaN coordinate and
    write the rest to the rides table."""
    out = _out(spark, "ingest_rides", out_dir)
    raw = read_rides(spark, data_dir)
    ok = ride_ops.usable_coordinates()
    sinks.write_table(raw.where(~ok), f"{out}/quarantine")
    good = raw.where(ok)
    sinks.write_table(good, f"{out}/rides")
    return spark.read.parquet(f"{out}/rides").select(*RIDE_COLUMNS)


def ingest_fares(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load fares; quarantine those with a missing money field and write the
    rest to the fares table."""
    out = _out(spark, "ingest_fares", out_dir)
    raw = read_fares(spark, data_dir)
    ok = fare_ops.usable_money()
    sinks.write_table(raw.where(~ok), f"{out}/quarantine")
    sinks.write_table(raw.where(ok), f"{out}/fares")
    return spark.read.parquet(f"{out}/fares").select(*FARE_COLUMNS)


def latest_fare_per_ride(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge fares into the table ``fares`` of ``out_dir``, keyed by ride (a
    later-arriving fare wins).  Call it with the same folder for every batch."""
    out = _out(spark, "latest_fares", out_dir)
    return sinks.merge_table(spark, f"{out}/fares", "ride_id", read_fares(spark, data_dir),
                             fare_ops.merge_latest_fares).select(*FARE_COLUMNS)


def fare_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge fares into the table ``history`` of ``out_dir`` and return every
    version of each ride's fare with the time it was in force, so that
    corrections can be audited.  Call it with the same folder for every batch."""
    out = _out(spark, "fare_history", out_dir)
    return sinks.merge_table(spark, f"{out}/history", "ride_id", read_fares(spark, data_dir),
                             fare_ops.merge_fare_history).where("changed").drop("changed")


def assemble_trips(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge ride events into the table ``trips`` of ``out_dir``, keyed by ride
    (latest START and END win).  Call it with the same folder for every batch."""
    out = _out(spark, "trips", out_dir)
    return sinks.merge_table(spark, f"{out}/trips", "ride_id", read_rides(spark, data_dir),
                             trips.upsert_trips).select(*trips.TRIP_COLUMNS)


# ---------------------------------------------------------------- ride reports

def dedupe_ride_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ride events without exact repeats."""
    return ride_ops.dedupe(read_rides(spark, data_dir))


def trips_to_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete trips turned back into START and END events."""
    return trips.trips_to_events(read_rides(spark, data_dir))


def price_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete trips priced as 3 + minutes + tip + tolls."""
    return trips.price_trips(read_rides(spark, data_dir), read_fares(spark, data_dir))


def fares_within(spark: SparkSession, data_dir: str, origin: dt.datetime = FARES_ORIGIN,
                 span: dt.timedelta = FARES_SPAN) -> DataFrame:
    """Fares that started before ``origin + span``."""
    return fare_ops.fares_within(read_fares(spark, data_dir), origin, span)


def geofence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ride events whose own location lies in the city box."""
    return ride_ops.geofence(read_rides(spark, data_dir))


def enrich_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleansed ride events with their start and end cells."""
    return ride_ops.enrich(read_rides(spark, data_dir))


def rides_with_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every START joined to every fare of the same ride."""
    return joins.rides_with_fares(read_rides(spark, data_dir), read_fares(spark, data_dir))


def suppress_fixed_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data keys that appear nowhere in the control list."""
    return joins.suppress_fixed_list(read_data_words(spark, data_dir), read_control_words(spark, data_dir))


def order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ride events in time order with their 1-based position."""
    return ride_ops.order_events(spark, read_rides(spark, data_dir))


def assign_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ride event indexed by its start and end cells."""
    return ride_ops.assign_cells(read_rides(spark, data_dir))


def cell_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centres of the cells where cleansed rides start."""
    return cells.cell_centers(read_rides(spark, data_dir))


def route_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleansed trips expanded into the cells of the established walk."""
    return cells.route_cells(read_rides(spark, data_dir))


def route_cells_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleansed trips expanded into connected west-to-east cell chains."""
    return cells.route_cells_corrected(read_rides(spark, data_dir))


def _starts(spark, data_dir):
    return ride_ops.start_events(read_rides(spark, data_dir))


def start_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The START events of the ride feed, repeats kept."""
    return _starts(spark, data_dir)


def trip_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Established planar distance of each START's trip (degree-valued cosine)."""
    return _starts(spark, data_dir).select(
        "ride_id", distance_km("start_lon", "start_lat", "end_lon", "end_lat").alias("distance"))


def trip_distance_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """True planar distance of each START's trip."""
    return _starts(spark, data_dir).select(
        "ride_id", distance_km("start_lon", "start_lat", "end_lon", "end_lat", corrected=True).alias("distance"))


def distance_to_point(spark: SparkSession, data_dir: str, point: tuple = FIXED_POINT) -> DataFrame:
    """Each event's established distance to a fixed point: from the pick-up
    for START, from the drop-off for END."""
    rides = read_rides(spark, data_dir)
    lon = F.lit(point[0]).cast("float")
    lat = F.lit(point[1]).cast("float")
    own_lon = F.when(F.col("is_start"), F.col("start_lon")).otherwise(F.col("end_lon"))
    own_lat = F.when(F.col("is_start"), F.col("start_lat")).otherwise(F.col("end_lat"))
    return rides.select("ride_id", "is_start", "event_time",
                        distance_km(lon, lat, own_lon, own_lat).alias("distance"))


def trip_heading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Established direction of travel of each START's trip."""
    return _starts(spark, data_dir).select(
        "ride_id", heading("start_lon", "start_lat", "end_lon", "end_lat").alias("heading"))


def trip_heading_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compass direction of travel of each START's trip (east 0, south 90)."""
    return _starts(spark, data_dir).select(
        "ride_id", heading_corrected("start_lon", "start_lat", "end_lon", "end_lat").alias("heading"))


def event_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ride event and fare stamped with its event time in epoch ms."""
    rides = read_rides(spark, data_dir).select(
        F.when(F.col("is_start"), F.lit("START")).otherwise(F.lit("END")).alias("kind"),
        "ride_id", F.unix_millis("event_time").alias("time_ms"))
    fares = read_fares(spark, data_dir).select(
        F.lit("FARE").alias("kind"), "ride_id", F.unix_millis("start_time").alias("time_ms"))
    return rides.unionByName(fares)


def sample_locations(spark: SparkSession, data_dir: str, seed: int = SAMPLE_SEED) -> DataFrame:
    """A repeatable uniform random point in the box for each START event."""
    return ride_ops.sample_locations(_starts(spark, data_dir), seed)


def hourly_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each hour's top-tipped driver."""
    return fare_ops.hourly_tips(read_fares(spark, data_dir))


def driver_hourly_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each driver's tips per hour of ride start."""
    return fare_ops.driver_hourly_tips(read_fares(spark, data_dir)).select(
        "driver_id", "hour_start", "fares", "total_tips")


def long_ride_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides longer than two hours or with no END."""
    return trips.long_rides(read_rides(spark, data_dir))


def ride_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duration of each complete ride."""
    return trips.ride_durations(read_rides(spark, data_dir))


def unmatched_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides that started but never got a fare."""
    return joins.unmatched_rides(read_rides(spark, data_dir), read_fares(spark, data_dir))


def orphan_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fares whose ride never appears in the ride feed."""
    return joins.orphan_fares(read_rides(spark, data_dir), read_fares(spark, data_dir))


def fare_total_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fares whose total disagrees with 3 + minutes + tip + tolls."""
    return trips.fare_total_audit(read_rides(spark, data_dir), read_fares(spark, data_dir))


def pickups_per_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleansed pick-ups per grid cell."""
    return cells.pickups_per_cell(read_rides(spark, data_dir))


def route_cell_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleansed trips crossing each cell along their routes."""
    return cells.route_cell_traffic(read_rides(spark, data_dir))


def driver_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each driver's rides, fares and tips per day."""
    return reports.driver_daily_summary(read_rides(spark, data_dir), read_fares(spark, data_dir))


def shared_cabs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cabs driven by more than one driver, with driver and ride counts."""
    return reports.shared_cabs(read_rides(spark, data_dir))


def tips_by_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fare counts and tipping by payment type."""
    return fare_ops.tips_by_payment_type(read_fares(spark, data_dir))


def late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ride events that reached the feed more than ten minutes late."""
    return trips.late_events(read_rides(spark, data_dir))


def out_of_order_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides whose END reached the feed before their START."""
    return trips.out_of_order_ends(read_rides(spark, data_dir))


def driver_shift_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drivers' shifts: event runs without an idle gap over an hour."""
    return sessions.driver_sessions(read_rides(spark, data_dir))


def driver_idle_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each driver's longest wait of the day between a drop-off and the next pick-up."""
    return sessions.longest_idle_gaps(read_rides(spark, data_dir))


def rides_under_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides and cabs under way at each minute: the fleet the city needs."""
    return trips.rides_under_way(read_rides(spark, data_dir))


def alerts_per_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts (one per transaction) per account."""
    return records.alerts_per_account(read_transactions(spark, data_dir))


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each token occurs across all text lines."""
    return records.word_counts(read_text_lines(spark, data_dir))


def blocked_key_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blocked keys with first block time, control count and suppressed count."""
    return joins.blocked_key_registry(read_data_words(spark, data_dir), read_control_words(spark, data_dir))


def approx_distinct_drivers_per_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct drivers picking up in each cell."""
    return cells.distinct_drivers_per_cell(read_rides(spark, data_dir))


def trip_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate duration percentiles per hour of day."""
    return reports.duration_quantiles(read_rides(spark, data_dir))


def approx_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred most frequent data-stream keys."""
    return records.top_keys(read_data_words(spark, data_dir), 100)


def approx_distinct_accounts_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions and estimated distinct accounts per hour."""
    return records.distinct_accounts_per_hour(read_transactions(spark, data_dir))


def cell_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of cells in the pick-up to drop-off trip network."""
    return graph.cell_flow_rank(spark, read_rides(spark, data_dir))


def pickup_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty k-means clusters of cleansed pick-up points, one row per ride."""
    return learn.pickup_clusters(read_rides(spark, data_dir))


def tip_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out tip predictions for rides in the last week."""
    return learn.tip_model(read_rides(spark, data_dir), read_fares(spark, data_dir))


def duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out duration predictions for rides in the last week."""
    return learn.duration_model(read_rides(spark, data_dir), read_fares(spark, data_dir))


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next week's pick-ups per hour and area, to send cabs where they will be needed."""
    return forecast.demand_forecast(read_rides(spark, data_dir))


def nearest_free_cab(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each pick-up the nearest cab that had just become free, to judge dispatching."""
    return dispatch.nearest_free_cab(spark, read_rides(spark, data_dir))


def fares_by_cab_and_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fare with the ride its cab had last begun, to settle fares with a wrong ride id."""
    return dispatch.fares_by_cab_and_time(read_rides(spark, data_dir), read_fares(spark, data_dir))


def passenger_survey(spark: SparkSession, data_dir: str, seed: int = SAMPLE_SEED) -> DataFrame:
    """Three rides of each pick-up cell for a survey, drawn in proportion to their passengers."""
    return cells.passenger_survey(read_rides(spark, data_dir), seed)


def shareable_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of rides that could have shared one cab, to judge a ride-sharing service."""
    return sharing.shareable_rides(spark, read_rides(spark, data_dir))


def zone_traffic(spark: SparkSession, data_dir: str, corners: list[tuple[float, float]] = CHARGED_ZONE) -> DataFrame:
    """Rides into, out of and within a zone by hour, to plan a charge for entering it."""
    return cells.zone_traffic(read_rides(spark, data_dir), Zone(corners))


def import_ride_lines(spark: SparkSession, lines_path: str, out_dir: str | None = None) -> DataFrame:
    """Load ride events from text lines; lines that aren't rides go to a
    quarantine table unchanged."""
    out = _out(spark, "import_rides", out_dir)
    parsed = parse_ride_lines(read_lines(spark, lines_path))
    sinks.write_table(parsed.where("ride IS NULL").select("value"), f"{out}/quarantine")
    return sinks.materialize(spark, parsed.where("ride IS NOT NULL").select("ride.*"), f"{out}/rides")


def trip_table_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, files: int | None = None) -> DataFrame:
    """Write the trip table that analysts query: complete rides inside the city
    with their fare, a folder per day, and trips from one area side by side.

    The stored table also has the pick-up point, ``start_lon`` and ``start_lat``;
    filters on these skip files without such trips.
    """
    out = _out(spark, "trip_table", out_dir)
    table = trips.trip_table(read_rides(spark, data_dir), read_fares(spark, data_dir))
    sinks.write_clustered(table, f"{out}/trips", "day", curve_place("start_lon", "start_lat"), files)
    return spark.read.schema(table.schema).parquet(f"{out}/trips").select(*table.columns[:-2])


def feed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, how complete and clean the ride and fare feeds were."""
    return reports.feed_quality(read_rides(spark, data_dir), read_fares(spark, data_dir))
