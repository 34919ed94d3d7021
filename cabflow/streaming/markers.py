"""End-of-input markers for event-time streams.

A watermark only moves when data moves it, so the last windows, the last
held records and the last open rides of a finite feed would otherwise stay
in state for ever.  A job that knows its input is complete appends one
marker row whose time column is ``END_OF_INPUT`` to a small marker folder
that is read as a second source.  The marker drives the watermark past every
real time, Spark runs one more batch, and every window, timer and held
record closes.  Marker rows are removed by a filter on the time column
placed *after* ``withWatermark``: the optimiser never pushes a predicate on
the event-time column below the watermark, so the marker is still seen.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow.sources.tables import stream_files

END_OF_INPUT = dt.datetime(9999, 1, 1, tzinfo=dt.timezone.utc)


def keep(df: DataFrame, time_col: str, condition: Column | None = None) -> DataFrame:
    """Filter applied *after* ``withWatermark``: drops end-of-input markers
    and rows failing ``condition``.

    The whole test is one expression that mentions the event-time column.
    The optimiser never pushes such a predicate below the watermark, so the
    marker row still reaches it; a separate predicate on other columns
    (say ``ride_id IS NOT NULL``) would be pushed below and would remove the
    marker before the watermark saw it.
    """
    cond = F.lit(True) if condition is None else F.coalesce(condition, F.lit(False))
    return df.where(F.when(F.col(time_col) < F.lit(END_OF_INPUT), cond).otherwise(F.lit(False)))


def create_marker_folder(spark: SparkSession, folder: str, schema) -> None:
    """Create an (empty) marker folder so a stream can watch it."""
    spark.createDataFrame([], schema).coalesce(1).write.mode("append").parquet(folder)


_PLACEHOLDERS = {
    T.StringType: "", T.BooleanType: False, T.ByteType: 0, T.ShortType: 0, T.IntegerType: 0,
    T.LongType: 0, T.FloatType: 0.0, T.DoubleType: 0.0,
}


def write_end_marker(spark: SparkSession, folder: str, schema, time_col: str) -> None:
    """Append the end-of-input marker row.

    ``time_col`` holds ``END_OF_INPUT``; every other column holds a non-null
    placeholder, so null tests the optimiser infers (from join keys, say)
    and pushes below the watermark never remove the marker.
    """
    values = []
    for f in schema.fields:
        if f.name == time_col or isinstance(f.dataType, T.TimestampType):
            values.append(END_OF_INPUT)
        else:
            values.append(_PLACEHOLDERS.get(type(f.dataType)))
    spark.createDataFrame([tuple(values)], schema).coalesce(1).write.mode("append").parquet(folder)


def with_marker(spark: SparkSession, stream: DataFrame, folder: str, schema) -> DataFrame:
    """``stream`` unioned with the marker stream of ``folder`` (same schema)."""
    return stream.unionByName(stream_files(spark, folder, schema))
