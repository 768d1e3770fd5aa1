"""Typing rules applied when FLAT text becomes HISTORY columns.

* Numbers: the text, trimmed of spaces, tabs and line ends, is a decimal of the digits 0 to 9 with
  optional sign, fraction and exponent, rounded half away from zero to two places. Anything
  else, digits of other scripts included, or a rounded magnitude of 10^10 or more, is
  uncastable. NULL stays NULL.
* Hour time: ``yyyy-MM-dd H:mm`` or ``yyyy-MM-dd HH:mm``; the wall clock is read in a
  given zone (UTC by default), independently of the session time zone. A wall time
  skipped by a clock change moves forward by the gap; a repeated one takes the earlier
  instant.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyfold import spec

TIME_PATTERN = r"^(\d{4})-(\d{2})-(\d{2}) (\d{1,2}):(\d{2})\z"


def to_decimal(text: Column) -> Column:
    """decimal(12,2) value of numeric text, or NULL when it is NULL or uncastable."""
    ascii_only = F.octet_length(text) == F.char_length(text)  # Spark would read any script's digits
    return F.when(ascii_only, text.try_cast(spec.DECIMAL))


def decimal_uncastable(text: Column) -> Column:
    """True for non-NULL text that does not cast to decimal(12,2)."""
    return text.isNotNull() & to_decimal(text).isNull()


def _time_part(text: Column, group: int) -> Column:
    return F.regexp_extract(text, TIME_PATTERN, group).try_cast("int")


def _matches_time(text: Column) -> Column:
    return text.rlike(TIME_PATTERN)


def wall_clock(text: Column, zone: str = "UTC") -> Column:
    """Instant of the hour's wall-clock text read in ``zone``; NULL when invalid."""
    ts = F.try_make_timestamp(
        _time_part(text, 1),
        _time_part(text, 2),
        _time_part(text, 3),
        _time_part(text, 4),
        _time_part(text, 5),
        F.lit(0).cast("decimal(8,6)"),
        F.lit(zone),
    )
    return F.when(_matches_time(text), ts)


def forecast_date(text: Column) -> Column:
    """Date part of valid hour text, else NULL."""
    return F.when(wall_clock(text).isNotNull(), F.to_date(F.substring(text, 1, 10)))


def time_uncastable(text: Column) -> Column:
    """True for non-NULL hour text that is not a valid wall-clock time."""
    return text.isNotNull() & wall_clock(text).isNull()


def batch_clock(day: Column, hh_mm: str = "09:20") -> Column:
    """The run clock of a daily batch: ``day`` at ``hh_mm`` UTC."""
    hours, minutes = (int(x) for x in hh_mm.split(":"))
    return F.try_make_timestamp(
        F.year(day), F.month(day), F.dayofmonth(day), F.lit(hours), F.lit(minutes),
        F.lit(0).cast("decimal(8,6)"), F.lit("UTC"),
    )


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant, whatever the session zone."""
    return F.to_date(F.to_utc_timestamp(ts, F.current_timezone()))
