"""Conversions between epoch milliseconds, date text and timestamps.

The valid range is the one of a 64-bit nanosecond clock: years 1677 to 2262,
that is +/- 9223372036854 milliseconds around the epoch.  Values outside it,
and text that is not a real ``YYYY-MM-DD`` date, become null instead of
failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest magnitude of an epoch-ms value that still fits a nanosecond clock.
EPOCH_MS_BOUND = 9223372036854

_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def in_epoch_range(ms: str | Column) -> Column:
    """True when an epoch-ms value lies within the supported range."""
    v = _col(ms)
    return v.between(-EPOCH_MS_BOUND, EPOCH_MS_BOUND)


def epoch_ms_to_timestamp(ms: str | Column) -> Column:
    """Epoch milliseconds to a UTC timestamp; null when null or out of range."""
    v = _col(ms).try_cast("long")
    return F.timestamp_millis(F.when(in_epoch_range(v), v))


MS_PER_DAY = 86_400_000


def iso_date_to_timestamp(text: str | Column) -> Column:
    """``YYYY-MM-DD`` naming a real calendar date to its midnight UTC, else null.

    The text is parsed as a calendar date (no time zone involved) and the
    date's day number is turned into epoch milliseconds, so the result does
    not depend on the session time zone.
    """
    s = _col(text)
    day = F.try_to_date(F.when(s.rlike(_ISO_DATE), s), "yyyy-MM-dd")
    ms = F.unix_date(day).cast("long") * F.lit(MS_PER_DAY)
    return F.timestamp_millis(F.when(in_epoch_range(ms), ms))


# Range of epoch-ms values a Spark timestamp can hold (years 1 to 9999).
SPARK_MS_MIN = -62135596800000
SPARK_MS_MAX = 253402300799999


def millis_to_timestamp(ms: str | Column) -> Column:
    """Epoch milliseconds to a timestamp wherever Spark can represent it."""
    v = _col(ms)
    return F.timestamp_millis(F.when(v.between(SPARK_MS_MIN, SPARK_MS_MAX), v))


def timestamp_to_epoch_ms(ts: str | Column) -> Column:
    """Timestamp to epoch milliseconds, the export form of every time column."""
    return F.unix_millis(_col(ts).cast("timestamp"))


def utc_day(ms: str | Column) -> Column:
    """UTC calendar day of an epoch-ms value, whatever the session time zone;
    null outside the range Spark dates can hold."""
    v = _col(ms)
    return F.date_from_unix_date(F.floor(F.when(v.between(SPARK_MS_MIN, SPARK_MS_MAX), v) / F.lit(MS_PER_DAY)).cast("int"))
