"""UTC calendar arithmetic that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_floor(ts: Column | str, micros: int) -> Column:
    """An instant cut down to a whole multiple of ``micros`` since the epoch (UTC)."""
    u = F.unix_micros(_c(ts))
    return F.timestamp_micros(u - F.pmod(u, F.lit(micros)))


def utc_hour(ts: Column | str) -> Column:
    return utc_floor(ts, MICROS_PER_HOUR)


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in seconds with fractions."""
    return (F.unix_micros(_c(later)) - F.unix_micros(_c(earlier))) / F.lit(float(MICROS_PER_SECOND))
