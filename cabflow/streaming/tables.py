"""Streams that keep their state in tables.

Each micro-batch reads the tables that the one before it left, and writes its
result and the tables' next version to folders named after its number.  A batch
that is run again after a failure replaces its own folders, so nothing is lost
or repeated.  The state is as distributed as any table: no value in it grows with
the feed, and one key's rows are no burden to another's.

Feeds arrive in order, but not in step.  A record is final once every feed has
got past its time of arrival; until then it is held in a table.  ``close`` asks for
the result as if the input were complete.  What this adds is kept apart from
the final part and worked out anew by the next call, so a feed may go on
afterwards, and nothing starts over.

Older versions are left in place; a retention rule may remove all but the two
newest from the folders ``state`` and ``batches``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow.operators.joins import blocked_keys, in_turn, pairs_of, suppress_blocked
from cabflow.sources.tables import names_in

RESULT, ARRIVED = "result", "arrived"
Tables = dict[str, DataFrame]
Store = Callable[[DataFrame], DataFrame]


def fold(spark: SparkSession, rows: DataFrame, out: str, schemas: dict[str, T.StructType],
         step: Callable[[DataFrame, Tables, bool, Store], Tables], close: bool, also: tuple[str, ...] = ()) -> DataFrame:
    """Process all rows of the stream that wait and return the whole result.

    ``step(rows, state, closing, store)`` returns the next version of the tables
    named in ``schemas``, with the rows that became final under ``result``.  The
    tables named in ``also`` are appended too; :func:`appended` reads them.
    ``store`` writes a frame that the step uses more than once and reads it back.
    """
    results = (RESULT, *also)

    def store(place: str) -> Store:
        def stored(table: DataFrame) -> DataFrame:
            table.write.mode("overwrite").parquet(place)
            return spark.read.schema(table.schema).parquet(place)
        return stored

    def read(version: str | None) -> Tables:
        return {name: spark.read.schema(schema).parquet(f"{out}/state/{version}/{name}") if version
                else spark.createDataFrame([], schema) for name, schema in schemas.items() if name not in results}

    def versions() -> list[str]:
        return [name for name in names_in(spark, f"{out}/state") if not name.startswith((".", "_"))]

    def batch(fresh: DataFrame, number: int) -> None:
        version = f"{number:012d}"
        before = max((v for v in versions() if v < version), default=None)
        # The batch's own session plans without adaptive execution; what it read is stored once and used from here.
        fresh = store(f"{out}/batches/{version}/rows")(fresh)
        for name, table in step(fresh, read(before), False, store(f"{out}/batches/{version}/step")).items():
            store(f"{out}/{name}/{version}" if name in results else f"{out}/state/{version}/{name}")(table)

    query = (rows.writeStream.foreachBatch(batch).option("checkpointLocation", f"{out}/checkpoints/{RESULT}")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    last, result = max(versions(), default=None), appended(spark, out, RESULT, schemas[RESULT])
    if close and last:
        # Written once, as results of earlier calls may still be read.
        if "_SUCCESS" not in names_in(spark, f"{out}/closing/{last}"):
            none = spark.createDataFrame([], rows.schema)
            store(f"{out}/closing/{last}")(step(none, read(last), True, store(f"{out}/batches/{last}/closing"))[RESULT])
        result = result.union(spark.read.schema(schemas[RESULT]).parquet(f"{out}/closing/{last}"))
    return result


def appended(spark: SparkSession, out: str, name: str, schema: T.StructType) -> DataFrame:
    """All that the batches of a stream have appended to table ``name``."""
    if not names_in(spark, f"{out}/{name}"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(f"{out}/{name}")


def latest(spark: SparkSession, out: str, name: str, schema: T.StructType) -> DataFrame:
    """The newest version of a stream's table ``name``."""
    version = max((v for v in names_in(spark, f"{out}/state") if not v.startswith((".", "_"))), default=None)
    return spark.read.schema(schema).parquet(f"{out}/state/{version}/{name}") if version else spark.createDataFrame([], schema)


def _passed(rows: DataFrame, arrived: DataFrame, sides: tuple[int, ...]) -> tuple[DataFrame, object]:
    """How far each feed has got, and the time that all of ``sides`` have
    reached (None while one of them has not begun)."""
    both = rows.select("side", "ingest_time").union(arrived).groupBy("side").agg(F.max("ingest_time").alias("ingest_time"))
    known = dict(map(tuple, both.collect()))
    return both, min(known[s] for s in sides) if all(known.get(s) for s in sides) else None


def _final(passed: object, closing: bool):
    """Whether a record's turn has come: no earlier one can still arrive."""
    if closing:
        return F.lit(True)
    return F.col("ingest_time") < F.lit(passed) if passed else F.lit(False)


def pair_step(rows: DataFrame, state: Tables, closing: bool, store: Store) -> Tables:
    """Pair STARTs and fares; ``open`` holds each ride's waiting record and
    those whose turn has not come.  END events only tell how far rides have got."""
    arrived, passed = _passed(rows, state[ARRIVED], (0, 1))
    records = state["open"].union(rows.where("r IS NOT NULL OR f IS NOT NULL"))
    final = _final(passed, closing)
    seq = store(in_turn(records.where(final)).where("paired OR waiting"))
    held = records.where(~final & F.col("ride_id").isNotNull())
    return {RESULT: pairs_of(seq), "open": seq.where("waiting").select(*records.columns).union(held), ARRIVED: arrived}


def suppress_step(rows: DataFrame, state: Tables, closing: bool, store: Store) -> Tables:
    """Pass data records that no earlier control record blocked; ``blocked``
    holds when each key was first blocked, ``held`` the data ahead of the control feed."""
    arrived, passed = _passed(rows, state[ARRIVED], (1,))
    columns = ["value", "ingest_time"]
    blocked = blocked_keys(state["blocked"].union(rows.where("side = 1").select(*columns))).select(
        "value", F.col("first_blocked").alias("ingest_time"))
    data = state["held"].union(rows.where("side = 0").select("seq", *columns))
    final = _final(passed, closing)
    return {RESULT: suppress_blocked(data.where(final), blocked), "blocked": blocked, "held": data.where(~final),
            ARRIVED: arrived}


def window_step(seconds: int, lateness: int) -> Callable[[DataFrame, Tables, bool, Store], Tables]:
    """Count each cell's rides per window once it has closed, ``lateness``
    seconds after its end; ``open`` holds the rides of windows still open, and
    rows that come later go to ``late``."""
    def step(rows: DataFrame, state: Tables, closing: bool, store: Store) -> Tables:
        rows = rows.withColumn("side", F.lit(0))
        arrived, passed = _passed(rows, state[ARRIVED], (0,))
        closes = F.col("window_start") + F.make_dt_interval(secs=F.lit(seconds + lateness))
        late = F.col("ingest_time") > closes
        keys = state["open"].columns
        seen = store(state["open"].union(rows.where(~late).select(*keys)).distinct())
        done = F.lit(True) if closing else closes < F.lit(passed) if passed else F.lit(False)
        counts = seen.where(done).groupBy("window_start", "cell").agg(
            F.count_if("is_start").alias("pickups"), F.count_if(~F.col("is_start")).alias("dropoffs"))
        return {RESULT: counts, "open": seen.where(~done), ARRIVED: arrived, "late": rows.where(late).drop("side")}

    return step


def long_ride_step(limit_minutes: int, open_hours: int | None,
                   retention_days: int | None) -> Callable[[DataFrame, Tables, bool, Store], Tables]:
    """Alert once on every ride that took longer than ``limit_minutes`` or has no
    END; ``rides`` holds each ride's latest START and END and whether it is decided."""
    def since(hours: int, passed: object):
        start = F.coalesce("s.event_time", "e.event_time")
        return start + F.make_dt_interval(hours=F.lit(hours)) <= F.lit(passed)

    def step(rows: DataFrame, state: Tables, closing: bool, store: Store) -> Tables:
        times = rows.select(F.lit(0).alias("side"), F.coalesce("s.ingest_time", "e.ingest_time").alias("ingest_time"))
        arrived, passed = _passed(times, state[ARRIVED], (0,))
        seen = store(state["rides"].union(rows).groupBy("ride_id").agg(
            F.max("s").alias("s"), F.max("e").alias("e"), F.bool_or("done").alias("done")))
        both, begun = F.col("s").isNotNull() & F.col("e").isNotNull(), F.col("s").isNotNull() & F.col("e").isNull()
        over = F.lit(True) if closing else since(open_hours, passed) if open_hours and passed else F.lit(False)
        long = F.col("e.event_time") - F.col("s.event_time") > F.make_dt_interval(mins=F.lit(limit_minutes))
        alerts = seen.where(~F.col("done") & ((both & long) | (begun & over))).select(
            "ride_id", F.col("s.event_time").alias("start_time"), F.col("e.event_time").alias("end_time"))
        kept = seen.where(~since(24 * retention_days, passed)) if retention_days and passed else seen
        return {RESULT: alerts, "rides": kept.withColumn("done", F.col("done") | both | (begun & over)), ARRIVED: arrived}

    return step


def newest_step(rows: DataFrame, state: Tables, closing: bool, store: Store) -> Tables:
    """Keep the greatest ``event`` of every ``key``, in whatever order they come."""
    both = state["board"].union(rows)
    return {RESULT: state[ARRIVED], "board": both.groupBy("key").agg(F.max("event").alias("event")), ARRIVED: state[ARRIVED]}
