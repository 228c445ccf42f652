"""Time helpers: instants to exchange wall-clock time, bucket starts, times of day."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quantlane import config


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


_EPOCH_NTZ = "1970-01-01 00:00:00"


def _epoch() -> Column:
    return F.lit(_EPOCH_NTZ).cast("timestamp_ntz")


def to_exchange_time(ts: Column | str, zone: str = config.EXCHANGE_ZONE) -> Column:
    """Wall-clock time of an instant in `zone`, as TIMESTAMP_NTZ.

    ``from_utc_timestamp`` shifts the instant's microseconds by the zone's
    offset at that instant (one offset lookup, independent of the session
    zone); adding those microseconds to the NTZ epoch reads them as a wall
    clock. No step passes through the session zone, so daylight-saving folds
    there cannot shift the result.
    """
    shifted = F.unix_micros(F.from_utc_timestamp(_col(ts), zone))
    return F.timestamp_add("MICROSECOND", shifted, _epoch())


def to_instant(local: Column | str, zone: str = config.EXCHANGE_ZONE) -> Column:
    """Instant of an exchange wall-clock NTZ time (inverse of `to_exchange_time`)."""
    micros = F.timestamp_diff("MICROSECOND", _epoch(), _col(local))
    return F.to_utc_timestamp(F.timestamp_micros(micros), zone)


def floor_time(local: Column | str, minutes: int) -> Column:
    """Start of the `minutes`-wide bucket holding an NTZ time (stays NTZ)."""
    return F.window(_col(local), f"{minutes} minutes").start


def time_of_day(local: Column | str) -> Column:
    """Time since local midnight, as a day-time interval."""
    c = _col(local)
    return c - c.cast("date").cast("timestamp_ntz")


def time_literal(hhmmss: str) -> Column:
    """A time of day such as '09:15:00' as a day-time interval literal."""
    return F.expr(f"INTERVAL '{hhmmss}' HOUR TO SECOND")


def within_hours(local: Column | str, start: str = config.SESSION_OPEN,
                 end: str = config.SESSION_CLOSE) -> Column:
    """True when the wall-clock time of day lies in [start, end], both ends kept."""
    tod = time_of_day(local)
    return (tod >= time_literal(start)) & (tod <= time_literal(end))


def format_stamp(local: Column | str) -> Column:
    """Run stamp text such as '2026-08-21 10:32 IST'."""
    return F.date_format(_col(local), "yyyy-MM-dd HH:mm 'IST'")


def ntz_literal(value) -> Column:
    """A wall-clock literal (datetime or text) as TIMESTAMP_NTZ, independent of any zone."""
    text = value.strftime("%Y-%m-%d %H:%M:%S.%f") if hasattr(value, "strftime") else str(value)
    return F.lit(text).cast("timestamp_ntz")
