"""Date keys and ages computed from instants, independent of the session time zone."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from routewise.functions.text import col_

MICROS_PER_DAY = 86_400_000_000


def utc_date(ts) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col_(ts)) / MICROS_PER_DAY).cast("int"))


def date_key(d) -> Column:
    """YYYYMMDD integer of a date."""
    d = col_(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_from_key(k) -> Column:
    """Date of a YYYYMMDD integer."""
    k = col_(k)
    return F.make_date((k / 10000).cast("int"), ((k / 100) % 100).cast("int"), (k % 100).cast("int"))


def display_date(d) -> Column:
    """Short human date such as ``Jun 5, 2026``; a dash for NULL."""
    return F.coalesce(F.date_format(col_(d), "MMM d, yyyy"), F.lit("-"))


def utc_timestamp_text(ts) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` of an instant in UTC."""
    secs = F.floor(F.unix_micros(col_(ts)) / 1_000_000)
    day_secs = F.pmod(secs, F.lit(86400))

    def two(x):
        return F.lpad(x.cast("string"), 2, "0")

    return F.concat(utc_date(ts).cast("string"), F.lit(" "),
                    two(F.floor(day_secs / 3600)), F.lit(":"),
                    two(F.floor(F.pmod(day_secs, F.lit(3600)) / 60)), F.lit(":"),
                    two(F.pmod(day_secs, F.lit(60))))


def instant(value) -> Column:
    """A timestamp literal; naive datetimes and 'YYYY-MM-DD[ HH:MM:SS]' strings are read as UTC."""
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value)
    if isinstance(value, _dt.date) and not isinstance(value, _dt.datetime):
        value = _dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    micros = int(value.timestamp()) * 1_000_000 + value.microsecond
    return F.timestamp_micros(F.lit(micros))


def as_date(value) -> _dt.date:
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def recency_label(ts, as_of) -> Column:
    """Age bucket relative to ``as_of``: just now, Nm ago, Nh ago, Nd ago (floored)."""
    minutes = F.floor((F.unix_micros(instant(as_of)) - F.unix_micros(col_(ts))) / 1000 / 60000)
    hours = F.floor(minutes / 60)
    return (F.when(minutes < 1, F.lit("just now"))
            .when(minutes < 60, F.concat(minutes.cast("string"), F.lit("m ago")))
            .when(hours < 24, F.concat(hours.cast("string"), F.lit("h ago")))
            .otherwise(F.concat(F.floor(hours / 24).cast("string"), F.lit("d ago"))))
