"""Time expressions that do not depend on the session time zone.

Trip times are wall-clock ``TIMESTAMP_NTZ`` values and weather times are
instants. ``date_trunc`` on an NTZ value goes through the session zone, so the
helpers below stay in NTZ arithmetic and give the same result whatever
``spark.sql.session.timeZone`` the caller's session uses.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_floor_ntz(ts) -> Column:
    """Truncate a ``TIMESTAMP_NTZ`` to the start of its hour, staying NTZ."""
    ts = _col(ts)
    return F.timestamp_add("HOUR", F.hour(ts), F.to_date(ts).cast("timestamp_ntz"))


def hour_number(ts) -> Column:
    """Whole hours since 1970 of a wall-clock NTZ value: a key for the calendar hour that costs less than its start."""
    ts = _col(ts)
    # Before 1970, dropping fractions of a second could reach the next hour.
    return F.floor(F.when(ts >= ntz_literal("1970-01-01 00:00:00"), whole_epoch_seconds(ts))
                   .otherwise(whole_epoch_seconds(hour_floor_ntz(ts))) / 3600)


def hour_start_ntz(number) -> Column:
    """Start of the hour that ``hour_number`` gave, as ``TIMESTAMP_NTZ``."""
    return F.timestamp_add("HOUR", _col(number), ntz_literal("1970-01-01 00:00:00"))


def month_start_ntz(ts) -> Column:
    """First day of the calendar month of a wall-clock value, as a date."""
    return F.trunc(F.to_date(_col(ts)), "month")


def epoch_seconds_to_utc_ntz(seconds) -> Column:
    """UTC wall-clock ``TIMESTAMP_NTZ`` for epoch seconds."""
    return F.timestamp_add("SECOND", _col(seconds), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def epoch_seconds_to_local_ntz(seconds, tz: str) -> Column:
    """Wall-clock time in ``tz`` for epoch seconds, as ``TIMESTAMP_NTZ``.

    Both instants of a repeated autumn hour map to the same wall-clock hour.
    """
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), epoch_seconds_to_utc_ntz(seconds))


def instant_to_local_ntz(ts, tz: str) -> Column:
    """Wall-clock time in ``tz`` of a ``TIMESTAMP`` instant, as ``TIMESTAMP_NTZ``."""
    return epoch_seconds_to_local_ntz(F.unix_seconds(_col(ts)), tz)


def whole_epoch_seconds(ts) -> Column:
    """Whole seconds since 1970 of a wall-clock NTZ value, sub-seconds dropped.

    ``unix_timestamp`` reads an NTZ value without any zone, so this is the
    same under every session time zone.
    """
    return F.unix_timestamp(_col(ts))


def ntz_literal(value) -> Column:
    """A wall-clock ``TIMESTAMP_NTZ`` literal from a naive datetime (or ISO text).

    Built from text, so no time zone is involved; a Python datetime literal
    would be read as an instant and shifted by the session zone.
    """
    text = value.isoformat(sep=" ") if hasattr(value, "isoformat") else str(value)
    return F.lit(text).cast("timestamp_ntz")
