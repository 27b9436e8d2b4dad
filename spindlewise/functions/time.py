"""Time arithmetic on TIMESTAMP_NTZ columns, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _interval_micros(interval: Column) -> Column:
    """Whole microseconds of a day-time interval."""
    def part(field: str) -> Column:
        return F.extract(F.lit(field), interval)

    return (
        part("DAY").cast("long") * F.lit(MICROS_PER_DAY)
        + part("HOUR").cast("long") * F.lit(MICROS_PER_HOUR)
        + part("MINUTE").cast("long") * F.lit(60 * MICROS_PER_SECOND)
        + (part("SECOND") * F.lit(MICROS_PER_SECOND)).cast("long")
    )


def epoch_micros(c: Column | str) -> Column:
    """Microseconds since 1970-01-01 of a wall-clock (UTC) timestamp.

    Subtracting two TIMESTAMP_NTZ values is plain arithmetic; ``timestamp_diff``
    would pass through the session time zone and move instants that fall in a
    daylight-saving gap there.
    """
    return _interval_micros(_col(c) - F.expr(_EPOCH))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in seconds, with the fraction, as a double."""
    return _interval_micros(_col(end) - _col(start)) / F.lit(1e6)


def day_bucket(c: Column | str) -> Column:
    """Whole days since 1970-01-01; used as an equi-join key for time ranges."""
    return F.floor(epoch_micros(c) / F.lit(MICROS_PER_DAY)).cast("long")


def hour_bucket(c: Column | str) -> Column:
    """Whole hours since 1970-01-01."""
    return F.floor(epoch_micros(c) / F.lit(MICROS_PER_HOUR)).cast("long")


def hour_start(c: Column | str) -> Column:
    """The wall-clock hour a timestamp falls in, as TIMESTAMP_NTZ.

    ``date_trunc`` would pass through the session time zone, which moves
    instants inside a daylight-saving gap to the next hour.
    """
    return F.expr(_EPOCH) + F.make_dt_interval(F.lit(0), hour_bucket(c).cast("int"), F.lit(0), F.lit(0))
