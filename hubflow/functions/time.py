"""Time expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(ts)) / MICROS_PER_DAY).cast("int"))


def floor_to(ts: Column | str, seconds: int) -> Column:
    """The instant ``ts`` rounded down to a multiple of ``seconds`` since the epoch."""
    step = seconds * MICROS_PER_SECOND
    return F.timestamp_micros((F.floor(F.unix_micros(_c(ts)) / step) * step).cast("long"))


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """Seconds from ``earlier`` to ``later``, with microseconds as fraction."""
    return (F.unix_micros(_c(later)) - F.unix_micros(_c(earlier))) / MICROS_PER_SECOND


def as_instant(ts: Column | str) -> Column:
    """Read a timestamp without zone as the UTC instant it names."""
    return F.convert_timezone(F.lit("UTC"), F.current_timezone(), _c(ts).cast("timestamp_ntz")).cast("timestamp")



def wall_clock_as_utc(ts: Column | str) -> Column:
    """The instant of a wall-clock timestamp (TIMESTAMP_NTZ) read as UTC."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, _c(ts)))
