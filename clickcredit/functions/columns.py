"""Scalar column expressions shared by the jobs.

Each function returns a ``Column`` built only from Spark built-ins, so it stays
inside whole-stage code generation. Time arithmetic is done on epoch
microseconds so that results never depend on the session time zone or on
calendar boundaries.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_US = 60_000_000
HOUR_US = 3_600_000_000
DAY_US = 86_400_000_000
# Width of the time buckets that split each user's ordered work across tasks:
# a task holds at most this much of one user's activity, and the per-user
# summary across buckets holds at most one row per bucket of the time span.
BUCKET_US = 10 * MINUTE_US

# The event name that marks a purchase.
PURCHASE = "purchase"

# Parameter keys promoted to staged columns, and the value slot each is read from.
TRAFFIC_KEYS = ("source", "medium", "campaign", "currency")
AMOUNT_KEY = "value"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(numerator: str | Column, divisor: int) -> Column:
    """Exact floor division of a bigint column by a positive constant."""
    n = col_of(numerator)
    return ((n - F.pmod(n, F.lit(divisor))) / F.lit(divisor)).cast("long")


def event_time(micros: str | Column) -> Column:
    """Epoch microseconds to a timestamp."""
    return F.timestamp_micros(col_of(micros))


def micros(ts: str | Column) -> Column:
    """Timestamp to epoch microseconds."""
    return F.unix_micros(col_of(ts))


def utc_date_of_micros(us: str | Column) -> Column:
    """UTC calendar day of an epoch-microsecond value."""
    return F.date_from_unix_date(floor_div(us, DAY_US).cast("int"))


def utc_date(ts: str | Column) -> Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    return utc_date_of_micros(micros(ts))


def instant(value: str | dt.datetime | dt.date) -> Column:
    """A timestamp literal for a UTC wall-clock time, independent of the session zone."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    us = (value - epoch) // dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(us).cast("long"))


def param_values(params: str | Column, key: str, slot: str) -> Column:
    """The ``slot`` values of the parameters in a list whose key is exactly ``key``."""
    return F.transform(
        F.filter(col_of(params), lambda p: p["key"] == F.lit(key)),
        lambda p: p["value"][slot],
    )


def largest_param(params: str | Column, key: str, slot: str) -> Column:
    """Largest non-NULL ``slot`` value among a list's parameters keyed ``key``."""
    return F.array_max(param_values(params, key, slot))


def is_conversion(name: str | Column) -> Column:
    """True for a purchase, false for anything else including a NULL name."""
    return col_of(name).eqNullSafe(F.lit(PURCHASE))


def event_id(user: str | Column, us: str | Column, name: str | Column) -> Column:
    """``user_micros_name``; NULL when any part is NULL."""
    return F.concat(col_of(user), F.lit("_"), col_of(us).cast("string"), F.lit("_"), col_of(name))


def channel(source: str | Column, medium: str | Column) -> Column:
    """``source / medium``; NULL when either part is NULL. Labels are not normalised."""
    return F.concat(col_of(source), F.lit(" / "), col_of(medium))


def whole_units(later: str | Column, earlier: str | Column, unit_us: int) -> Column:
    """Elapsed whole units from ``earlier`` to ``later``, truncated; NULL if either is NULL."""
    return floor_div(micros(later) - micros(earlier), unit_us)


def whole_minutes(later: str | Column, earlier: str | Column) -> Column:
    return whole_units(later, earlier, MINUTE_US)


def whole_days(later: str | Column, earlier: str | Column) -> Column:
    return whole_units(later, earlier, DAY_US)


def starts_session(ts: str | Column, prev: str | Column, gap_minutes: int = 30) -> Column:
    """1 for a user's first event or one after more than ``gap_minutes`` whole minutes."""
    return (
        F.when(col_of(prev).isNull(), F.lit(1))
        .when(whole_minutes(ts, prev) > F.lit(gap_minutes), F.lit(1))
        .otherwise(F.lit(0))
    )


def zero_if_null(revenue: str | Column) -> Column:
    return F.coalesce(col_of(revenue), F.lit(0.0))


MONEY = "decimal(38,9)"


# Amounts below this are added exactly: the sum of a hundred billion of them still fits MONEY.
LARGEST_EXACT = 1e18


def money_sum(amount: str | Column) -> Column:
    """Revenue sum as a double, 0 for no rows.

    Amounts are added as decimals, so that row order doesn't matter; only larger ones than any real
    purchase, infinite ones and NaN are added as doubles.
    """
    value = col_of(amount)
    fits = F.abs(value) < F.lit(LARGEST_EXACT)
    exact = F.coalesce(F.sum(F.when(fits, value).cast(MONEY)), F.lit(0).cast(MONEY)).cast("double")
    return exact + F.coalesce(F.sum(F.when(~fits, value)), F.lit(0.0))
