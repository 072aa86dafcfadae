"""Row filters on transactions.

Every filter compares the bare ``transaction_date`` column with a typed literal, so Catalyst can
push it into the Parquet scan (row-group skipping by min/max statistics) instead of evaluating a
function of the column on every row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.functions import literals as L

DATE = "transaction_date"


def filter_date_range(
    tx: DataFrame,
    start: L.TimeLike | None = None,
    end: L.TimeLike | None = None,
    whole_end_day: bool = False,
) -> DataFrame:
    """Rows with ``start <= transaction_date <= end``; unchanged unless both bounds are given.

    A bare date means its midnight, so ``end="2024-03-31"`` stops at 00:00 of that day; with
    ``whole_end_day=True`` the end moves to the day's last microsecond.
    """
    if start is None or end is None:
        return tx
    end_ts = L.as_datetime(end)
    if whole_end_day:
        end_ts = dt.datetime.combine(end_ts.date(), dt.time(23, 59, 59, 999999))
    return tx.filter((F.col(DATE) >= L.ts(start)) & (F.col(DATE) <= L.ts(end_ts)))


def filter_since(tx: DataFrame, since: L.TimeLike) -> DataFrame:
    """Rows strictly newer than ``since``; a row exactly at ``since`` is excluded."""
    if since is None:
        raise ValueError("since is required")
    return tx.filter(F.col(DATE) > L.ts(since))


def day_bounds(day: L.TimeLike) -> tuple[dt.datetime, dt.datetime]:
    d = L.as_date(day)
    start = dt.datetime.combine(d, dt.time())
    return start, start + dt.timedelta(days=1)


def filter_day(tx: DataFrame, day: L.TimeLike) -> DataFrame:
    """Rows of one calendar day: ``day 00:00 <= transaction_date < next day 00:00``."""
    start, stop = day_bounds(day)
    return tx.filter((F.col(DATE) >= L.ts(start)) & (F.col(DATE) < L.ts(stop)))


def filter_equals(df: DataFrame, column: str, value: str) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly (case, spaces and Unicode form matter)."""
    return df.filter(F.col(column) == F.lit(value))


def filter_month(tx: DataFrame, month: int) -> DataFrame:
    """Rows whose event falls in calendar month ``month`` (1-12) of any year."""
    if not 1 <= int(month) <= 12:
        raise ValueError("month must be 1..12")
    return tx.filter(F.month(F.col(DATE)) == F.lit(int(month)))


def filter_last_days(tx: DataFrame, last_days: int, as_of: L.TimeLike) -> DataFrame:
    """Rows on or after midnight of ``as_of - last_days``; no upper bound."""
    start = dt.datetime.combine(L.as_date(as_of) - dt.timedelta(days=int(last_days)), dt.time())
    return tx.filter(F.col(DATE) >= L.ts(start))


def filter_calendar(
    tx: DataFrame,
    month: int | None = None,
    last_days: int | None = None,
    as_of: L.TimeLike | None = None,
) -> DataFrame:
    """Either one month number across years, or the last ``last_days`` days before ``as_of``."""
    if month is not None:
        return filter_month(tx, month)
    if last_days is not None and as_of is not None:
        return filter_last_days(tx, last_days, as_of)
    raise ValueError("give month, or last_days with as_of")
