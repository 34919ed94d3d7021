"""Text rendering and tokenising as Spark column expressions.

Lines are written with no quoting or escaping: fields joined by commas, a
null field as the text ``null``.  Instants print as ISO-8601 UTC ending in
``Z`` with the fraction shown only when non-zero, in groups of three digits
(``2020-01-01T12:00:00Z``, ``2020-01-01T12:00:00.250Z``).  Floats print in
the JVM's float text (``-73.9947``, ``0.0``, ``1.0E7``), which is what
Spark's float-to-string cast produces.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def instant_text(ts) -> Column:
    """ISO-8601 UTC text of a timestamp, independent of the session time zone."""
    us = F.unix_micros(_col(ts))
    days = F.floor(us / F.lit(_MICROS_PER_DAY)).cast("long")
    of_day = us - days * F.lit(_MICROS_PER_DAY)
    seconds = F.floor(of_day / F.lit(1_000_000)).cast("long")
    frac = of_day - seconds * F.lit(1_000_000)
    hh = F.lpad(F.floor(seconds / 3600).cast("string"), 2, "0")
    mm = F.lpad(F.floor((seconds % 3600) / 60).cast("string"), 2, "0")
    ss = F.lpad((seconds % 60).cast("string"), 2, "0")
    fraction = (
        F.when(frac == 0, F.lit(""))
        .when(frac % 1000 == 0, F.concat(F.lit("."), F.lpad((frac / 1000).cast("long").cast("string"), 3, "0")))
        .otherwise(F.concat(F.lit("."), F.lpad(frac.cast("string"), 6, "0")))
    )
    day_text = F.date_from_unix_date(days.cast("int")).cast("string")
    return F.when(us.isNotNull(), F.concat(day_text, F.lit("T"), hh, F.lit(":"), mm, F.lit(":"), ss,
                                           fraction, F.lit("Z")))


def field_text(c) -> Column:
    """A field as line text: its string form, or ``null`` when missing."""
    return F.coalesce(_col(c).cast("string"), F.lit("null"))


def join_fields(*fields: Column) -> Column:
    """Fields joined by commas, unquoted (``concat_ws`` with nulls made visible)."""
    return F.concat_ws(",", *[F.coalesce(f, F.lit("null")) for f in fields])


def ride_line(prefix: str = "") -> Column:
    """A ride event as one line: id, START/END, time, four coordinates,
    passengers, taxi and driver."""
    p = prefix

    def c(name):
        return F.col(p + name)

    kind = F.when(c("is_start"), F.lit("START")).when(~c("is_start"), F.lit("END"))
    return join_fields(
        field_text(c("ride_id")), kind, instant_text(c("event_time")),
        field_text(c("start_lon")), field_text(c("start_lat")),
        field_text(c("end_lon")), field_text(c("end_lat")),
        field_text(c("passenger_cnt")), field_text(c("taxi_id")), field_text(c("driver_id")),
    )


def fare_line(ride_id="ride_id", taxi_id="taxi_id", driver_id="driver_id", start_time="start_time",
              payment_type="payment_type", tip="tip", tolls="tolls", total_fare="total_fare") -> Column:
    """A fare as one line: ride, taxi, driver, start time, payment type, tip,
    tolls and total."""
    return join_fields(
        field_text(ride_id), field_text(taxi_id), field_text(driver_id), instant_text(_col(start_time)),
        field_text(payment_type), field_text(tip), field_text(tolls), field_text(total_fare),
    )


def person_line(age="age", name="name") -> Column:
    """A person as ``Person{age=21, name='ghi'}``; a null name prints as null."""
    return F.concat(F.lit("Person{age="), field_text(age), F.lit(", name='"), field_text(name), F.lit("'}"))


def space_tokens(text) -> Column:
    """Tokens of a line split on the space character U+0020 only.

    Leading and inner empty tokens are kept and trailing ones dropped, so
    ``'a  b  '`` gives ``[a, '', b]``, ``' a'`` gives ``['', a]``, ``''``
    gives ``['']`` and a line of spaces gives ``[]``.  Tabs and other white
    space stay inside tokens.  A null line gives null (no tokens).
    """
    t = _col(text)
    trimmed = F.rtrim(t)
    return (
        F.when(t == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " "))
    )
