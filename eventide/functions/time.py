"""Event-time column expressions.

Windows are tumbling and aligned to the epoch: a time ``t`` (in any unit)
belongs to ``[t - pmod(t, size), t - pmod(t, size) + size)``. ``pmod`` keeps
the remainder non-negative, so times before 1970 floor correctly. Everything
is integer arithmetic on epoch milliseconds or microseconds, so the result
never depends on the session time zone and stays inside whole-stage codegen.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNITS_MS = {
    "ms": 1, "millisecond": 1, "milliseconds": 1,
    "s": 1000, "sec": 1000, "second": 1000, "seconds": 1000,
    "min": 60_000, "minute": 60_000, "minutes": 60_000,
    "h": 3_600_000, "hour": 3_600_000, "hours": 3_600_000,
    "d": 86_400_000, "day": 86_400_000, "days": 86_400_000,
}

# Times beyond this (a year short of the last timestamp, so that windows have an
# end) have no window; their sums have a null window start.
MAX_MS = (2 ** 63 - 1) // 1000 - 366 * 86_400_000


def duration_ms(value: str | int) -> int:
    """Milliseconds of a duration such as ``"10 seconds"``, ``"1 minute"`` or ``250``."""
    if isinstance(value, int):
        return value
    m = re.fullmatch(r"\s*(-?\d+)\s*([a-zA-Z]+)\s*", value)
    if not m or m.group(2).lower() not in _UNITS_MS:
        raise ValueError(f"unsupported duration: {value!r}")
    return int(m.group(1)) * _UNITS_MS[m.group(2).lower()]


def spark_interval(value: str | int) -> str:
    """The duration as a Spark interval string (for ``withWatermark``/``window``)."""
    return f"{duration_ms(value)} milliseconds"


def to_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms(ts: str | Column) -> Column:
    """Epoch milliseconds of a TIMESTAMP, truncated toward the past."""
    return F.floor(F.unix_micros(to_col(ts)) / 1000).cast("bigint")


def from_epoch_ms(ms: str | Column) -> Column:
    """TIMESTAMP of epoch milliseconds."""
    return F.timestamp_millis(to_col(ms))


def truncate_to_ms(ts: str | Column) -> Column:
    """Drop sub-millisecond digits of a TIMESTAMP (toward the past)."""
    return F.timestamp_millis(epoch_ms(ts))


def window_start_ms(ms: str | Column, size: str | int) -> Column:
    """Epoch-ms start of the tumbling window holding epoch-ms ``ms``."""
    size_ms = duration_ms(size)
    m = to_col(ms)
    return m - F.pmod(m, F.lit(size_ms))


def window_start(ts: str | Column, size: str | int) -> Column:
    """TIMESTAMP start of the tumbling window holding TIMESTAMP ``ts``."""
    size_us = duration_ms(size) * 1000
    us = F.unix_micros(to_col(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(size_us)))


def window_end(start: str | Column, size: str | int) -> Column:
    """Exclusive end of the window that starts at TIMESTAMP ``start``."""
    return F.timestamp_micros(F.unix_micros(to_col(start)) + F.lit(duration_ms(size) * 1000))


def floor_minute(ts: str | Column) -> Column:
    """Truncate a TIMESTAMP to its minute; null stays null."""
    return window_start(ts, 60_000)


def floor_hour(ts: str | Column) -> Column:
    """Truncate a TIMESTAMP to its UTC hour."""
    return window_start(ts, 3_600_000)
