"""Parsing of ISO-8601 reading times carried as text in the messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date and time, 'T' or space separator, optional fraction, optional Z or +/-HH:MM offset.
_LENIENT = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?\z"
# Date and time with 'T' separator and an explicit offset.
_STRICT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})\z"
_HAS_OFFSET = r"(Z|[+-]\d{2}:\d{2})\z"


def _instant(text: Column) -> Column:
    # Text without an offset names a UTC time; appending Z keeps that independent of the
    # session time zone. Impossible dates (Feb 30, hour 25) fail the cast and give null.
    with_zone = F.when(text.rlike(_HAS_OFFSET), text).otherwise(F.concat(text, F.lit("Z")))
    return with_zone.try_cast("timestamp")


def event_time(text: Column) -> Column:
    """The instant a reading-time string names, or null when it is not a date and time."""
    return F.when(text.rlike(_LENIENT), _instant(text)).otherwise(F.lit(None).cast("timestamp"))


def is_strict_timestamp(text: Column) -> Column:
    """True for an ISO-8601 date-time with a real date, 'T' separator and explicit offset."""
    return F.coalesce(text.rlike(_STRICT) & _instant(text).isNotNull(), F.lit(False))


def utc_day(ts: Column) -> Column:
    """The UTC date of an instant, in any session time zone."""
    return F.to_date(F.to_utc_timestamp(ts, F.current_timezone()))


def iso_utc(ts: Column) -> Column:
    """Format an instant as ISO-8601 UTC ending '+00:00', with a six-digit fraction unless zero."""
    # Shift by the session zone's offset so the rendered wall clock is UTC in any session.
    base = F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss")
    micros = F.unix_micros(ts) % 1_000_000
    frac = F.when(micros == 0, F.lit("")).otherwise(F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0")))
    return F.concat(base, frac, F.lit("+00:00"))
