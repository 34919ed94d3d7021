"""Joins between feeds: ride/fare pairing and control-stream suppression.

* ``rides_with_fares``: inner equi-join of START events and fares.
* ``pair_once``: the one-waiting-record-per-key pairing, where arrival order
  decides which START meets which fare.  Batch form: a tagged union and one
  window per ride, no Python.
* ``suppress_blocked`` / ``suppress_fixed_list``: drop data keys blocked by a
  control stream, ordered by arrival time or treating the list as fixed.

Small sides are broadcast only after their row count is checked against a
limit; above it the join falls back to a shuffle join, where adaptive query
execution splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from cabflow.operators.rides import latest_starts, start_events
from cabflow.schemas import FARE_COLUMNS, PAIR_COLUMNS, RIDE_COLUMNS, TAXI_FARES, TAXI_RIDES

# Largest row count a side may have to be broadcast to every executor.
BROADCAST_MAX_ROWS = 2_000_000


def checked_broadcast(small: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(small)`` when it has at most ``max_rows`` rows, else ``small``.

    The count stops at ``max_rows + 1`` rows, so checking a large side costs
    little.  Without the hint Spark plans a shuffle join, and adaptive
    execution may still broadcast it if its measured size turns out small.
    """
    n = small.limit(max_rows + 1).count()
    return F.broadcast(small) if n <= max_rows else small


def _fare_side(fares: DataFrame) -> DataFrame:
    return fares.select(
        "ride_id",
        F.col("taxi_id").alias("fare_taxi_id"), F.col("driver_id").alias("fare_driver_id"),
        "start_time", "payment_type", "tip", "tolls", "total_fare",
        F.col("ingest_time").alias("fare_ingest_time"),
    )


def rides_with_fares(rides: DataFrame, fares: DataFrame) -> DataFrame:
    """Every START event joined to every fare of the same ride.

    Repeats and corrections multiply; END events and unmatched records give
    nothing.  A shuffle join on ``ride_id`` (ride ids are near-unique, so
    partitions stay even).
    """
    starts = start_events(rides).select(*RIDE_COLUMNS)
    return starts.join(_fare_side(fares), "ride_id", "inner").select(*PAIR_COLUMNS)


def pair_once(rides: DataFrame, fares: DataFrame) -> DataFrame:
    """Pair START events with fares, holding at most one waiting record per ride.

    Records of a ride are taken in arrival order (``ingest_time``, START
    before fare on a tie).  A record meeting a waiting record of the other
    side forms a pair and empties the key; one meeting a waiting record of
    its own side replaces it.  Unpaired records give nothing.

    Equivalent window form: a new run starts wherever a record has the same
    side as the one before it; inside a run sides alternate and rows 0-1,
    2-3, ... pair up.  Exact copies are first collapsed map-side (at most two
    survive, which changes nothing); then one window per ride over the
    tagged union computes every step with a single sort.
    """
    return pairs_of(in_turn(tagged_starts(rides).unionByName(tagged_fares(fares))))


def tagged_starts(rides: DataFrame) -> DataFrame:
    """START events as records of side 0, with the event in ``r``."""
    row = F.struct(*RIDE_COLUMNS)
    return start_events(rides).select("ride_id", "ingest_time", F.lit(0).alias("side"), row.alias("r"),
                                      F.lit(None).cast(struct_type(TAXI_FARES)).alias("f"))


def tagged_fares(fares: DataFrame) -> DataFrame:
    """Fares as records of side 1, with the fare in ``f``."""
    row = F.struct(*FARE_COLUMNS)
    return fares.select("ride_id", "ingest_time", F.lit(1).alias("side"),
                        F.lit(None).cast(struct_type(TAXI_RIDES)).alias("r"), row.alias("f"))


def in_turn(tagged: DataFrame) -> DataFrame:
    """Each ride's records in order of arrival, with what became of them:
    ``paired`` with the next record, or still ``waiting`` at the end."""
    tagged = tagged.where(F.col("ride_id").isNotNull())
    # Exact copies arrive together (same arrival time and side).  However
    # many copies arrive in a row, they act like two: the first may pair,
    # the second then waits and the rest only replace it.  Collapsing them
    # map-side to at most two keeps a heavily copied record out of a single
    # task.
    copies = tagged.groupBy("ride_id", "ingest_time", "side", "r", "f").agg(F.count(F.lit(1)).alias("n"))
    tagged = copies.select("ride_id", "ingest_time", "side", "r", "f",
                           F.explode(F.sequence(F.lit(1), F.least(F.col("n"), F.lit(2)).cast("int")))
                           .alias("copy"))
    w = Window.partitionBy("ride_id").orderBy("ingest_time", "side", "copy")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seq = (tagged
           .withColumn("rn", F.row_number().over(w))
           .withColumn("new_run", F.coalesce(F.lag("side").over(w) == F.col("side"), F.lit(True)))
           .withColumn("run_start", F.max(F.when(F.col("new_run"), F.col("rn"))).over(running)))
    seq = seq.withColumns({
        "next_r": F.lead("r").over(w),
        "next_f": F.lead("f").over(w),
        "next_new_run": F.lead("new_run").over(w),
    })
    # A row at an even position of its run pairs with the next row when that
    # row continues the run.
    free = ((F.col("rn") - F.col("run_start")) % 2) == 0
    return seq.withColumns({"paired": F.coalesce(free & ~F.col("next_new_run"), F.lit(False)),
                            "waiting": free & F.col("next_new_run").isNull()})


def pairs_of(seq: DataFrame) -> DataFrame:
    """The pairs among records that :func:`in_turn` has ordered."""
    ride = F.when(F.col("side") == 0, F.col("r")).otherwise(F.col("next_r"))
    fare = F.when(F.col("side") == 1, F.col("f")).otherwise(F.col("next_f"))
    out = seq.where("paired").select(ride.alias("ride"), fare.alias("fare"))
    return out.select(
        *[F.col(f"ride.{c}").alias(c) for c in RIDE_COLUMNS],
        F.col("fare.taxi_id").alias("fare_taxi_id"), F.col("fare.driver_id").alias("fare_driver_id"),
        *[F.col(f"fare.{c}").alias(c) for c in ["start_time", "payment_type", "tip", "tolls", "total_fare"]],
        F.col("fare.ingest_time").alias("fare_ingest_time"),
    )


def struct_type(schema: T.StructType) -> T.StructType:
    """The type of a struct that holds a row of ``schema`` (for typed nulls)."""
    return T.StructType([T.StructField(f.name, f.dataType) for f in schema.fields])


def blocked_keys(control: DataFrame) -> DataFrame:
    """Per non-null control key: when it was first blocked and how many
    control records named it."""
    return (control.where(F.col("value").isNotNull()).groupBy("value")
            .agg(F.min("ingest_time").alias("first_blocked"), F.count(F.lit(1)).alias("controls")))


def suppress_blocked(data: DataFrame, control: DataFrame,
                     max_broadcast_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Drop a data record when a control record with the same key arrived at
    or before it (``ingest_time``).

    Keys compare as exact text; a null key never blocks and is never
    blocked.  Repeats are judged one by one.  The control side is reduced to
    one row per key before the join, and broadcast when its size is checked
    small, so the skewed data side is never shuffled by key.
    """
    registry = checked_broadcast(blocked_keys(control).select("value", "first_blocked"), max_broadcast_rows)
    joined = data.join(registry, "value", "left")
    return (joined.where(F.col("first_blocked").isNull() | (F.col("ingest_time") < F.col("first_blocked")))
            .select("seq", "value", "ingest_time"))


def suppress_fixed_list(data: DataFrame, control: DataFrame,
                        max_broadcast_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Drop data records whose key appears anywhere in the control list."""
    keys = control.where(F.col("value").isNotNull()).select("value").distinct()
    return data.join(checked_broadcast(keys, max_broadcast_rows), "value", "left_anti").select(
        "seq", "value", "ingest_time")


def blocked_key_registry(data: DataFrame, control: DataFrame,
                         max_broadcast_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Every blocked key with its first block time, control count and the
    number of data records it suppressed.

    The suppressed count is an inner join of data to the (broadcast) registry
    followed by a count per key; the count combines map-side, so a hot key
    costs no more than a cold one.
    """
    registry = blocked_keys(control)
    reg = checked_broadcast(registry.select("value", "first_blocked"), max_broadcast_rows)
    hits = (data.join(reg, "value", "inner")
            .where(F.col("ingest_time") >= F.col("first_blocked"))
            .groupBy("value").agg(F.count(F.lit(1)).alias("suppressed")))
    return (registry.join(hits, "value", "left")
            .select("value", "first_blocked", "controls",
                    F.coalesce(F.col("suppressed"), F.lit(0)).cast("long").alias("suppressed")))


def unmatched_rides(rides: DataFrame, fares: DataFrame) -> DataFrame:
    """Rides with a START but no fare at all: id, start time and driver of
    the latest START."""
    starts = latest_starts(rides, ["event_time", "driver_id"])
    return (starts.join(fares.select("ride_id"), "ride_id", "left_anti")
            .select("ride_id", F.col("event_time").alias("start_time"), "driver_id"))


def orphan_fares(rides: DataFrame, fares: DataFrame) -> DataFrame:
    """Fares whose ride never appears in the ride feed, counted per ride."""
    counts = fares.groupBy("ride_id").agg(F.count(F.lit(1)).alias("fares"))
    return counts.join(rides.select("ride_id"), "ride_id", "left_anti")
