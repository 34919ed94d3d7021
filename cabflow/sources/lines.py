"""Ride events read back from the text lines that jobs write."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.schemas import TAXI_RIDES

# How each type is written; anything else isn't a field of that type.
_NUMBER = r"-?\d+"
_WRITTEN = {"bigint": _NUMBER, "smallint": _NUMBER, "boolean": "START|END",
            "float": r"-?\d+\.\d+(E-?\d+)?|NaN|-?Infinity",
            "timestamp": r"[+-]?\d{4,}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{3}|\.\d{6})?Z"}


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """All lines of the text files under ``path``; only a line feed ends one."""
    return spark.read.option("lineSep", "\n").text(path)


def parse_ride_lines(lines: DataFrame) -> DataFrame:
    """Add ``ride`` to lines: the event that ``value`` holds, or null.

    A ride has the ten fields of an event but its arrival, between commas, each
    written as its type is; ``null`` stands for a missing value.
    """
    fields = F.split("value", ",", -1)
    columns = [f for f in TAXI_RIDES.fields if f.name != "ingest_time"]

    def read(place: int, kind: str) -> tuple[Column, Column]:
        text = F.get(fields, F.lit(place))
        value = (text == "START") if kind == "boolean" else F.when(text != "null", text.try_cast(kind))
        missing = F.lit(False) if kind == "boolean" else text == "null"
        return value, missing | (text.rlike(rf"^({_WRITTEN[kind]})\z") & value.isNotNull())

    read_as = [read(i, f.dataType.simpleString()) for i, f in enumerate(columns)]
    valid = F.size(fields) == len(columns)
    for _, right in read_as:
        valid = valid & right
    return lines.withColumn("ride", F.when(valid, F.struct(*[v.alias(f.name) for (v, _), f in zip(read_as, columns)])))
