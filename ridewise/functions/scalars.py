"""Scalar column functions shared by the trip jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_money_sum(c) -> Column:
    """Sum of dollar amounts, exact to the cent, returned as double.

    Amounts are summed as whole cents in a 64-bit integer, so the result
    does not depend on the order in which partitions are combined.
    """
    cents = F.round(col(c) * 100).cast("long")
    return (F.sum(cents) / F.lit(100)).cast("double")


def hour_floor(ts) -> Column:
    """Truncate a wall-clock (``timestamp_ntz``) time to its hour.

    Built from its fields, so the session time zone plays no part.
    """
    t = col(ts)
    return F.make_timestamp_ntz(
        F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0)
    )


def as_ntz(value) -> Column:
    """A literal wall-clock time (string, date or datetime) as ``timestamp_ntz``."""
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S")
    elif isinstance(value, dt.date):
        value = value.strftime("%Y-%m-%d 00:00:00")
    return F.lit(str(value)).cast("timestamp_ntz")


def as_date(value) -> Column:
    if isinstance(value, (dt.date, dt.datetime)):
        value = value.strftime("%Y-%m-%d")
    return F.lit(str(value)).cast("date")


def on_day(ts, day) -> Column:
    """``ts`` lies in the half-open day ``[day 00:00, next day 00:00)``."""
    start = as_date(day)
    return (col(ts) >= start.cast("timestamp_ntz")) & (
        col(ts) < F.date_add(start, 1).cast("timestamp_ntz")
    )


def in_time_range(ts, lo, hi=None) -> Column:
    """Half-open range ``lo <= ts < hi``; without ``hi`` there is no upper bound."""
    cond = col(ts) >= as_ntz(lo)
    if hi is not None:
        cond = cond & (col(ts) < as_ntz(hi))
    return cond


def duration_seconds(pickup, dropoff) -> Column:
    """Whole seconds from pickup to dropoff, truncated toward zero; may be negative."""
    return F.timestamp_diff("SECOND", col(pickup), col(dropoff))


def source_month(source_file) -> Column:
    """The ``YYYY-MM`` of a monthly file name, or null if it has none."""
    m = F.regexp_extract(col(source_file), r"(\d{4}-\d{2})", 1)
    return F.when(m != "", m)


def month_start(period) -> Column:
    """First instant of a ``YYYY-MM`` period as ``timestamp_ntz``."""
    return F.concat(period, F.lit("-01 00:00:00")).cast("timestamp_ntz")


def utc_date(ts) -> Column:
    """The UTC calendar date of an instant (``timestamp``), whatever the session zone."""
    days = F.floor(F.unix_micros(col(ts)) / F.lit(86_400_000_000))
    return F.date_from_unix_date(days.cast("int"))


def fill_unknown(c) -> Column:
    return F.coalesce(col(c), F.lit("Unknown"))


def route_label(pickup_name, dropoff_name) -> Column:
    """``pickup / dropoff``; a missing name reads ``Unknown``."""
    return F.concat(fill_unknown(pickup_name), F.lit(" / "), fill_unknown(dropoff_name))


def base_code(base_num) -> Column:
    """Code a dispatching base number such as ``B02884`` as ``s/b44``.

    The first character is dropped and the rest must be an unsigned decimal
    integer n, else the code is null.  The prefix is ``s/`` when n is
    divisible by 7, else ``a/`` when divisible by 3, else ``e/``; then n in
    lowercase hexadecimal, zero-padded to at least three digits.
    """
    digits = F.substring(col(base_num), 2, 1 << 30)
    n = F.when(digits.rlike(r"^[0-9]+$"), digits.try_cast("long"))
    prefix = (
        F.when(n % 7 == 0, F.lit("s/"))
        .when(n % 3 == 0, F.lit("a/"))
        .otherwise(F.lit("e/"))
    )
    hexed = F.lower(F.hex(n))
    padded = F.when(F.length(hexed) < 3, F.lpad(hexed, 3, "0")).otherwise(hexed)
    return F.when(n.isNotNull(), F.concat(prefix, padded))
