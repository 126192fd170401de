"""Time expressions computed from epoch arithmetic, so results never depend
on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms(ts: Column | str) -> Column:
    """Epoch milliseconds of a timestamp, floored."""
    return F.unix_millis(_col(ts))


def utc_floor(ts: Column | str, unit_micros: int) -> Column:
    """Truncate a timestamp to a whole UTC unit (minute, hour, ...) by arithmetic."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(unit_micros)))


def _local_micros(ts: Column | str, tz: str) -> Column:
    # from_utc_timestamp shifts the instant by the zone's offset at that instant,
    # independent of the session zone; the shifted micros read as local wall time.
    return F.unix_micros(F.from_utc_timestamp(_col(ts), tz))


def local_day(ts: Column | str, tz: str = "UTC") -> Column:
    """The calendar day (yyyy-MM-dd) of a timestamp in zone ``tz``."""
    micros = _local_micros(ts, tz)
    days = F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days).cast("string")


def local_hour(ts: Column | str, tz: str = "UTC") -> Column:
    """The hour of day (0-23) of a timestamp in zone ``tz``."""
    micros = _local_micros(ts, tz)
    return (F.pmod(micros, F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_HOUR)).cast("int")


def window_start(ms: Column | str, size_ms: int | Column) -> Column:
    """Start of the epoch-aligned tumbling window holding ``ms``: floor(ms / size) * size."""
    m = _col(ms)
    size = size_ms if isinstance(size_ms, Column) else F.lit(size_ms).cast("long")
    return m - F.pmod(m, size)


def event_time(ms: Column | str) -> Column:
    """Epoch milliseconds as an event-time timestamp (for ``withWatermark`` and ``window``)."""
    return F.timestamp_millis(_col(ms))
