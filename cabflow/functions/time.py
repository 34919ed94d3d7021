"""Time helpers that do not depend on the session time zone.

Buckets are computed on epoch microseconds, so hours and days are UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_millis(ts) -> Column:
    """Milliseconds since the epoch, sub-millisecond part dropped toward -inf."""
    return F.unix_millis(_col(ts))


def hour_start(ts) -> Column:
    """Start of the UTC hour holding ``ts``."""
    return F.timestamp_seconds(F.floor(F.unix_micros(_col(ts)) / F.lit(3_600_000_000)) * F.lit(3600))


def floor_to(ts, seconds: int) -> Column:
    """Start of the UTC-aligned bucket of ``seconds`` holding ``ts``."""
    us = seconds * 1_000_000
    return F.timestamp_seconds(F.floor(F.unix_micros(_col(ts)) / F.lit(us)) * F.lit(seconds))


def utc_day(ts) -> Column:
    """The UTC calendar day of ``ts`` as a DATE."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def utc_hour_of_day(ts) -> Column:
    """Hour of the UTC day, 0 to 23."""
    return F.floor(F.pmod(F.unix_micros(_col(ts)), F.lit(86_400_000_000)) / F.lit(3_600_000_000)).cast("int")


def seconds_between(start, end) -> Column:
    """``end - start`` in seconds as a double, keeping microseconds."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))).cast("double") / F.lit(1_000_000.0)
