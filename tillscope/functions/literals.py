"""Typed literals for wall-clock times.

Python ``datetime`` literals become session-time-zone ``timestamp`` values in Spark, which would
shift a ``timestamp_ntz`` comparison by the zone offset.  These helpers build ``timestamp_ntz``
and ``date`` literals from ISO text instead; Catalyst folds the cast, so a filter on the bare
column still reaches the Parquet scan as a pushed filter.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

TimeLike = str | dt.datetime | dt.date


def iso_timestamp(value: TimeLike) -> str:
    """ISO text ``yyyy-MM-dd HH:mm:ss[.ffffff]`` for a date, datetime or ISO string."""
    if isinstance(value, dt.datetime):
        return value.isoformat(sep=" ")
    if isinstance(value, dt.date):
        return f"{value.isoformat()} 00:00:00"
    text = str(value).strip().replace("T", " ")
    dt.datetime.fromisoformat(text)  # validate on the client, never inside the query
    return text if " " in text else f"{text} 00:00:00"


def iso_date(value: TimeLike) -> str:
    if isinstance(value, dt.datetime):
        return value.date().isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    text = str(value).strip()
    return dt.date.fromisoformat(text[:10]).isoformat()


def ts(value: TimeLike) -> Column:
    """A ``timestamp_ntz`` literal."""
    return F.lit(iso_timestamp(value)).cast("timestamp_ntz")


def day(value: TimeLike) -> Column:
    """A ``date`` literal."""
    return F.lit(iso_date(value)).cast("date")


def as_date(value: TimeLike) -> dt.date:
    return dt.date.fromisoformat(iso_date(value))


def as_datetime(value: TimeLike) -> dt.datetime:
    return dt.datetime.fromisoformat(iso_timestamp(value))


_EPOCH = "1970-01-01"
_US_PER_DAY = 86_400_000_000


def epoch_micros(column: str | Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a ``timestamp_ntz`` wall-clock value.

    Built from the value's own date and time fields, so no session time zone is involved:
    casting to ``timestamp`` first would make a difference across a daylight-saving change
    come out an hour off.
    """
    c = F.col(column) if isinstance(column, str) else column
    days = F.datediff(F.to_date(c), F.lit(_EPOCH).cast("date")).cast("bigint")
    seconds = F.hour(c) * 3600 + F.minute(c) * 60
    fraction = (F.date_part(F.lit("SECOND"), c) * F.lit(1_000_000)).cast("bigint")
    return days * F.lit(_US_PER_DAY) + seconds.cast("bigint") * F.lit(1_000_000) + fraction
