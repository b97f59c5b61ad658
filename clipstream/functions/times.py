"""Time parsing and formatting that do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date and time, 'T' or a space between them, optional fraction,
# optional 'Z' or +hh:mm / -hh:mm offset.  Anything else, a
# trailing line feed included, parses to NULL.
ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?\z"
_HAS_ZONE = r"(Z|[+-]\d{2}:\d{2})\z"


def parse_utc_timestamp(col: Column | str) -> Column:
    """Parse ISO-8601 text to a timestamp; text without a zone is taken as UTC.

    Returns NULL for empty or malformed text instead of failing the query.
    """
    c = F.col(col) if isinstance(col, str) else col
    zoned = F.when(c.rlike(_HAS_ZONE), c).otherwise(F.concat(c, F.lit("Z")))
    return F.when(c.rlike(ISO_DATETIME), F.try_to_timestamp(zoned))


def utc_wall_clock(ts: Column | str) -> Column:
    """The UTC wall-clock reading of a timestamp, as TIMESTAMP_NTZ."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), c.cast("timestamp_ntz"))


def format_utc(ts: Column | str, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Format a timestamp as its UTC wall clock."""
    return F.date_format(utc_wall_clock(ts), pattern)


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.to_date(utc_wall_clock(ts))


def as_utc_datetime(as_of: str | dt.datetime) -> dt.datetime:
    """Normalise an ``as_of`` given as text or datetime to an aware UTC datetime."""
    if isinstance(as_of, str):
        value = dt.datetime.fromisoformat(as_of.replace("Z", "+00:00"))
    else:
        value = as_of
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def instant(as_of: str | dt.datetime) -> Column:
    """A timestamp literal for ``as_of``; naive values are UTC."""
    value = as_utc_datetime(as_of)
    micros = int((value - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) / dt.timedelta(microseconds=1))
    return F.timestamp_micros(F.lit(micros))


def epoch_seconds(as_of: str | dt.datetime) -> int:
    """Whole epoch seconds of ``as_of``."""
    return int(as_utc_datetime(as_of).timestamp() // 1)
