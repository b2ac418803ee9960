"""Timestamp and date expressions, always in UTC."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from changeledger.functions.numbers import floor_div

HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# Regex fragments for ISO 8601 timestamps.
_DATE = r"\d{4}-\d{2}-\d{2}"
_MINUTES = r"[T ]\d{2}:\d{2}"
_SECONDS = r":\d{2}(?:\.\d+)?"
_ZONE = r"(?:Z|[+-]\d{2}(?::?\d{2})?)"


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset. Return null for any other input.

    A plain cast would use the session time zone when the offset is missing, and read '12:30' as that time today.
    """
    naive_timestamp = text.try_cast("timestamp_ntz").cast("string")
    no_seconds_pattern = rf"^({_DATE}{_MINUTES})({_ZONE})\z"
    return (
        F.when(text.rlike(rf"^{_DATE}{_MINUTES}{_SECONDS}{_ZONE}\z"), text)
        .when(
            text.rlike(rf"^{_DATE}(?:{_MINUTES}(?:{_SECONDS})?)?\z"),
            F.concat(naive_timestamp, F.lit("Z")),
        )
        .when(
            text.rlike(no_seconds_pattern),
            F.regexp_replace(text, no_seconds_pattern, "$1:00$2"),
        )
        .try_cast("timestamp")
    )


def timestamp_or_now(timestamp: datetime | None) -> Column:
    """Return ``timestamp`` as a literal (UTC if naive), or the query's current timestamp if it is ``None``."""
    if timestamp is None:
        return F.current_timestamp()
    since_epoch = timestamp.replace(tzinfo=timestamp.tzinfo or UTC) - _EPOCH
    return F.timestamp_micros(F.lit(since_epoch // timedelta(microseconds=1)))


def epoch_ms_to_timestamp(epoch_ms: Column | str) -> Column:
    """Convert epoch milliseconds to a timestamp.

    Values that overflow, such as nanoseconds sent by mistake, become null instead of failing the job.
    """
    return F.timestamp_micros(F.try_multiply(epoch_ms, F.lit(1000)))


def epoch_ms_to_utc_date(epoch_ms: Column) -> Column:
    return F.date_from_unix_date(floor_div(epoch_ms, DAY_MS).try_cast("int"))


def utc_date(timestamp: Column | str) -> Column:
    return epoch_ms_to_utc_date(F.unix_millis(timestamp))


def utc_hour(timestamp: Column | str) -> Column:
    return F.pmod(floor_div(F.unix_millis(timestamp), HOUR_MS), 24)


def is_utc_weekend(timestamp: Column | str) -> Column:
    """Check whether ``timestamp`` falls on a Saturday or Sunday in UTC. Return false for null."""
    return F.coalesce(F.weekday(utc_date(timestamp)) >= 5, F.lit(False))
