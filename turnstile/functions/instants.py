"""Text instants and UTC calendar fields.

Instants arrive as ISO-8601 text with a 'T' or a space before the time, with
'Z', a numeric offset, or no zone (meaning UTC). Anything else is NULL, never
an error. Calendar fields are computed from epoch microseconds so they are in
UTC whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_TIME = r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?"
_ZONE = r"(?:Z|[+-]\d{2}(?::?\d{2})?)"
WITH_ZONE = _DATE_TIME + _ZONE
WITHOUT_ZONE = _DATE_TIME

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def parse_instant(text: Column) -> Column:
    """ISO-8601 text to a TIMESTAMP; zoneless text is UTC; unreadable or NULL gives NULL."""
    # Spark reads a time with a zone only if it has seconds.
    whole = F.regexp_replace(text, r"^(.{13}:\d{2})(?!:)", "$1:00")
    return (
        F.when(_matches(text, WITH_ZONE), F.try_to_timestamp(whole))
        .when(_matches(text, WITHOUT_ZONE), F.try_to_timestamp(F.concat(whole, F.lit("Z"))))
    )


def _matches(text: Column, pattern: str) -> Column:
    return text.rlike(rf"^{pattern}\z")


def instant_sql(text: str) -> str:
    """SQL expression (DuckDB): an ISO-8601 text instant as TIMESTAMPTZ; zoneless is UTC; else NULL."""
    return (f"CASE WHEN regexp_full_match({text}, '{WITH_ZONE}') THEN try_cast({text} AS TIMESTAMPTZ) "
            f"WHEN regexp_full_match({text}, '{WITHOUT_ZONE}') THEN try_cast({text} || 'Z' AS TIMESTAMPTZ) END")


def instant_form(text: Column) -> Column:
    """Classify a text instant: 'null', 'unreadable', 'with_offset' or 'without_zone'."""
    ts = parse_instant(text)
    return (
        F.when(text.isNull(), F.lit("null"))
        .when(ts.isNull(), F.lit("unreadable"))
        .when(_matches(text, WITH_ZONE), F.lit("with_offset"))
        .otherwise(F.lit("without_zone"))
    )


def whole_days_between(later: Column, earlier: Column) -> Column:
    """Floored elapsed days from ``earlier`` to ``later``: one hour before is day -1."""
    return F.floor((F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(MICROS_PER_DAY)).cast("bigint")


def utc_hour(ts: Column) -> Column:
    """Hour of day 0-23 in UTC."""
    return F.pmod(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_HOUR)), F.lit(24)).cast("int")


def utc_weekday(ts: Column) -> Column:
    """Day of week in UTC, Monday 0 to Sunday 6 (1970-01-01 was a Thursday)."""
    return F.pmod(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)) + F.lit(3), F.lit(7)).cast("int")


def utc_date(ts: Column) -> Column:
    """Calendar date in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_month(ts: Column) -> Column:
    """Calendar month in UTC as 'YYYY-MM'."""
    return F.date_format(utc_date(ts), "yyyy-MM")


def utc_hour_start(ts: Column) -> Column:
    """Start of the UTC hour holding ``ts``."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR))


def utc_day_start(ts: Column) -> Column:
    """Start of the UTC day holding ``ts``."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)) * F.lit(MICROS_PER_DAY))
