"""Time expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_MINUTE = 60_000
MS_PER_HOUR = 3_600_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_time(epoch_ms: str | Column) -> Column:
    """Event time as a timestamp from an epoch-millisecond long."""
    return F.timestamp_millis(_col(epoch_ms))


def epoch_ms(ts: str | Column) -> Column:
    """Milliseconds since the epoch, truncating sub-millisecond digits."""
    return F.unix_millis(_col(ts))


def floor_ms(epoch: str | Column, width_ms: int) -> Column:
    """Start of the ``width_ms`` window holding an epoch-ms value (floor, also below 0)."""
    c = _col(epoch)
    return c - F.pmod(c, F.lit(width_ms))


def window_start_ts(epoch: str | Column, width_ms: int) -> Column:
    """UTC start of the tumbling window holding an epoch-ms value, as a timestamp."""
    return F.timestamp_millis(floor_ms(epoch, width_ms))


def hour_start(ts: str | Column) -> Column:
    """UTC hour holding a timestamp, independent of the session time zone."""
    return window_start_ts(epoch_ms(ts), MS_PER_HOUR)


def whole_seconds_between(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from ``start`` to ``end``, truncated toward zero."""
    return F.timestamp_diff("SECOND", _col(start), _col(end))


def millis_between(start: str | Column, end: str | Column) -> Column:
    """Milliseconds from ``start`` to ``end`` (``end - start``)."""
    return epoch_ms(end) - epoch_ms(start)
