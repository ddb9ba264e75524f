"""Publish-time parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ISO-8601 instant: date, 'T', time, an optional fraction of one to six
# digits and a zone that is 'Z' or an +hh:mm / -hh:mm offset.
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})$"
ISO_INSTANT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"


def parse_published_at(raw: Column) -> Column:
    """The UTC instant of an ISO publish time, or null when it does not parse.

    The offset is honoured, so the session time zone never changes the result.
    Out-of-range fields, surrounding white space and any other shape give null
    instead of an error.
    """
    return F.when(
        raw.rlike(ISO_INSTANT), F.try_to_timestamp(raw, F.lit(ISO_INSTANT_FORMAT))
    )


MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """Hour of the day (0-23) of a timestamp in UTC, whatever the session zone."""
    return F.pmod(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_HOUR)), F.lit(24)).cast("int")


def seconds_between(later: Column, earlier: Column) -> Column:
    """Whole seconds from ``earlier`` to ``later``, rounded down (may be negative)."""
    return F.floor((F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000)).cast("long")
