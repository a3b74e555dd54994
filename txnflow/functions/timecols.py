"""Time arithmetic on zone-less event times, exact to the microsecond."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

_UNITS = {"s": 1, "min": 60, "h": 3600, "D": 86_400}


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a timestamp, read as wall-clock time.

    ``unix_micros`` rejects ``timestamp_ntz``; a difference against a zone-less epoch does not
    depend on the session time zone.
    """
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"),
                            col.cast("timestamp_ntz"))


def seconds_between(earlier: Column, later: Column) -> Column:
    """Fractional seconds from ``earlier`` to ``later``."""
    return (epoch_micros(later) - epoch_micros(earlier)).cast("double") / MICROS_PER_SECOND


def duration_micros(spec: str | int | float) -> int:
    """A fixed duration such as ``'2D'``, ``'30min'``, ``'12h'`` or ``'90s'`` in microseconds.

    Plain numbers are seconds. Calendar units (months, years) are not fixed and are rejected.
    """
    if isinstance(spec, (int, float)):
        return int(round(spec * MICROS_PER_SECOND))
    text = spec.strip()
    for unit in sorted(_UNITS, key=len, reverse=True):
        if text.endswith(unit):
            number = text[: -len(unit)] or "1"
            return int(round(float(number) * _UNITS[unit] * MICROS_PER_SECOND))
    raise ValueError(f"unsupported duration {spec!r}; use s, min, h or D")
