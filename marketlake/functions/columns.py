"""Column expressions shared by the jobs: time buckets, epochs, safe ratios, pair parts.

All are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def hour_interval() -> Column:
    """A one-hour interval, to add to timestamps."""
    return F.expr("INTERVAL 1 HOUR")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_start(c: str | Column) -> Column:
    """Start of the UTC clock hour holding the timestamp."""
    return F.date_trunc("hour", col(c))


def day_start(c: str | Column) -> Column:
    """Midnight UTC of the timestamp's day, as a timestamp."""
    return F.date_trunc("day", col(c))


def utc_day(c: str | Column) -> Column:
    """UTC calendar date of the timestamp (the session runs in UTC)."""
    return F.to_date(col(c))


def utc_month(c: str | Column) -> Column:
    """First day of the timestamp's UTC calendar month."""
    return F.trunc(F.to_date(col(c)), "month")


def plus_hours(c: str | Column, hours: int | float) -> Column:
    return col(c) + F.expr(f"INTERVAL {int(hours * 3600 * 1_000_000)} MICROSECONDS")


def plus_minutes(c: str | Column, minutes: int | float) -> Column:
    return col(c) + F.expr(f"INTERVAL {int(minutes * 60 * 1_000_000)} MICROSECONDS")


def epoch_ms(c: str | Column) -> Column:
    """Epoch milliseconds, truncated toward the past."""
    return F.unix_millis(col(c))


def seconds_between(later: str | Column, earlier: str | Column) -> Column:
    """later - earlier in fractional seconds, exact to the microsecond."""
    return (F.unix_micros(col(later)) - F.unix_micros(col(earlier))) / F.lit(1_000_000.0)


def ratio(num: str | Column, den: str | Column) -> Column:
    """num / den, null when den is 0 or null."""
    return F.try_divide(col(num), F.nullif(col(den), F.lit(0.0)))


def change(cur: str | Column, prev: str | Column) -> Column:
    """cur / prev - 1, null when prev is 0 or null."""
    return ratio(cur, prev) - F.lit(1.0)


def finite(c: str | Column) -> Column:
    """The value when it is a finite double, else null."""
    v = col(c)
    return F.when(~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v)


def pair_base(pair: str | Column) -> Column:
    """Part of a BASE/QUOTE pair before its first '/' (the whole string when there is none)."""
    return F.substring_index(col(pair), "/", 1)


def pair_quote(pair: str | Column) -> Column:
    """Part of a pair after its first '/', null when there is none."""
    p = col(pair)
    idx = F.instr(p, "/")
    return F.when(idx > 0, F.substr(p, idx + 1))
