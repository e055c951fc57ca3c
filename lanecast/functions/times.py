"""Strict parsing of incident and reading timestamps, and time bucketing for aggregations."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_YEAR_PATTERN = r"(?!0000)\d{4}"
_READING_TIME_PATTERN = _YEAR_PATTERN + r"-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?"


@dataclass(frozen=True)
class TimeFormat:
    """A Spark datetime ``pattern`` and a regex, ``shape``, that the entire string must match.

    The pattern alone accepts malformed values such as three-digit days and signed years.
    """

    pattern: str
    shape: str


# Timestamp format of the incident exports.
INCIDENT_TIME = TimeFormat("M/d/yyyy H:mm", rf"\d\d?/\d\d?/{_YEAR_PATTERN} \d\d?:\d\d")


def _matches_pattern(text_col: str, pattern: str) -> Column:
    return F.col(text_col).rlike(rf"\A(?:{pattern})\z")


def parse_incident_time(
    text_col: str, time_format: TimeFormat = INCIDENT_TIME
) -> Column:
    """Parse ``text_col`` as a timestamp, returning null for other formats or invalid dates."""
    parsed = F.try_to_timestamp(text_col, F.lit(time_format.pattern))
    return F.when(_matches_pattern(text_col, time_format.shape), parsed)


def reading_time(text_col: str) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss`` with optional fractional seconds, returning null if invalid."""
    return F.when(
        _matches_pattern(text_col, _READING_TIME_PATTERN),
        F.col(text_col).try_cast("timestamp"),
    )


def format_reading_time(timestamp_col: str) -> Column:
    """Format a timestamp as a reading's ``ts``. The fixed-width strings sort chronologically."""
    return F.date_format(timestamp_col, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")


def _to_microseconds(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def floor_time(timestamp: Column | str, interval: timedelta) -> Column:
    """Round ``timestamp`` down to a multiple of ``interval`` since the epoch."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        micros - F.pmod(micros, F.lit(_to_microseconds(interval)))
    )


def ceil_time(timestamp: Column | str, interval: timedelta) -> Column:
    """Round ``timestamp`` up to a multiple of ``interval`` since the epoch."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        micros + F.pmod(-micros, F.lit(_to_microseconds(interval)))
    )


def truncate_to_hour(timestamp: Column | str) -> Column:
    """Truncate ``timestamp`` to the start of the hour."""
    return floor_time(timestamp, timedelta(hours=1))


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed, fractional number of minutes from ``start`` to ``end``."""
    return (F.unix_micros(end) - F.unix_micros(start)) / _to_microseconds(
        timedelta(minutes=1)
    )
