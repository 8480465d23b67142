"""Timestamp helpers: strict parsing, formatting and UTC calendar arithmetic."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# Timestamps end in `Z` in API responses and in `+00:00` in the audit log's row images.
RFC3339_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
RFC3339_OFFSET_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"

# Each timestamp pattern captures the local time (group 1) and any numeric offset (group 2).
_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_HOUR = r"(?:[01]\d|2[0-3])"
_CLOCK = rf"{_HOUR}:[0-5]\d:[0-5]\d"
_RFC3339_TIME = rf"\A({_DATE}T{_CLOCK}(?:\.\d+)?)(?:Z|([+-]{_HOUR}:[0-5]\d))\z"
_DUMP_TIME = rf"\A({_DATE} {_CLOCK}(?:\.\d{{1,6}})?)([+-]{_HOUR}(?::[0-5]\d)?)\z"


def as_utc(moment: date | datetime) -> datetime:
    """Convert to a UTC datetime. Dates map to midnight, and naive datetimes are treated as UTC."""
    if not isinstance(moment, datetime):
        moment = datetime.combine(moment, time())
    return moment.astimezone(UTC) if moment.tzinfo else moment.replace(tzinfo=UTC)


def from_micros(epoch_micros: int) -> datetime:
    """Convert epoch microseconds to a UTC datetime. Spark collects timestamps in local time."""
    return _EPOCH + timedelta(microseconds=epoch_micros)


def timestamp_literal(moment: date | datetime) -> Column:
    """Build a timestamp literal that is independent of the system time zone."""
    return F.timestamp_micros(
        F.lit((as_utc(moment) - _EPOCH) // timedelta(microseconds=1))
    )


def _parse(text: Column, pattern: str) -> Column:
    """Parse a timestamp, validating the format by regex because Spark's cast is too lenient."""
    # The cast validates the date but rejects offsets beyond 18 hours, so apply those manually.
    local_ts = F.regexp_extract(text, pattern, 1).try_cast("timestamp")
    hhmm = F.rpad(
        F.replace(F.regexp_extract(text, pattern, 2), F.lit(":")), 5, "0"
    ).cast("long")
    offset_minutes = hhmm - 40 * (hhmm / 100).cast("long")
    utc_ts = F.timestamp_micros(
        F.unix_micros(local_ts) - offset_minutes * MICROS_PER_MINUTE
    )
    return F.when(text.rlike(pattern), F.coalesce(text.try_cast("timestamp"), utc_ts))


def parse_rfc3339(text: Column) -> Column:
    """Read `2024-01-05T10:00:00.5+02:00` or `...Z`, cut to microseconds; null for anything else."""
    return _parse(text, _RFC3339_TIME)


def parse_dump_time(text: Column) -> Column:
    """Parse the text dump format, `2024-01-05 10:00:00.5+02` or `...+05:30`; null if invalid."""
    return _parse(text, _DUMP_TIME)


def format_rfc3339(moment: Column) -> Column:
    """Write an instant like `2024-01-05T10:00:00.000000Z`."""
    return F.date_format(moment, RFC3339_FORMAT)


def plus_one_month(moment: Column) -> Column:
    """Add one calendar month, keeping the time of day and clamping to the month's last day."""
    return moment + F.expr("INTERVAL 1 MONTH")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return `end` minus `start` in microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)


def floor_div(value: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def month_start(moment: Column | str) -> Column:
    """Truncate a timestamp to the first day of its month, as a date."""
    return F.trunc(F.to_date(moment), "month")


def year_month(moment: Column | str) -> Column:
    """Format a timestamp as year and month, e.g. `2023-12`."""
    return F.date_format(moment, "yyyy-MM")


def storage_tier(closed_at: Column | str) -> Column:
    """Return the quarter of `closed_at`, e.g. `2024Q1`, or `active` if it is null."""
    quarter = F.concat(F.year(closed_at), F.lit("Q"), F.quarter(closed_at))
    return F.coalesce(quarter, F.lit("active"))
