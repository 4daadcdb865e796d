"""Exact timestamp arithmetic, and date formats for reports and exports."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Report formats for dates (Spark pattern) and window bounds (strftime pattern).
REPORT_DATE_FORMAT = "MM-dd-yyyy"
REPORT_TIMESTAMP_FORMAT = "%m-%d-%Y %H:%M:%S UTC"

# Missing-value placeholders for exports, activity columns and display, respectively.
NOT_AVAILABLE = "N/A"
NEVER = "never"
DASH = "—"

_ISO_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_ISO_TIMESTAMP_PATTERN = (
    _ISO_DATE_PATTERN + r"T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})"
)


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform floor division without converting to floating point."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def period_index(instant: Column, duration: timedelta) -> Column:
    """Return the index of the fixed-length period containing a timestamp, from the Unix epoch."""
    return floor_div(F.unix_micros(instant), duration // MICROSECOND)


def elapsed(start: Column, end: Column, unit: timedelta) -> Column:
    """Return the whole units from start to end, rounded down; negative if end precedes start."""
    return floor_div(F.unix_micros(end) - F.unix_micros(start), unit // MICROSECOND)


def distance_ms(left: Column, right: Column) -> Column:
    """Return the absolute difference between two timestamps in milliseconds, rounded down."""
    return F.call_function(
        "div", F.abs(F.unix_micros(left) - F.unix_micros(right)), F.lit(1000)
    )


def next_report_time(instant: Column, report_hour: int) -> Column:
    """Return the first occurrence of ``report_hour`` (UTC) at or after a timestamp."""
    offset = report_hour * HOUR
    epoch_days = period_index(instant - (offset + MICROSECOND), DAY) + 1
    return F.timestamp_micros(epoch_days * (DAY // MICROSECOND) + offset // MICROSECOND)


def format_report_date(instant: Column, placeholder: str = NOT_AVAILABLE) -> Column:
    """Format a timestamp as a report date, or return ``placeholder`` if null."""
    return F.coalesce(F.date_format(instant, REPORT_DATE_FORMAT), F.lit(placeholder))


def format_iso_date(instant: Column) -> Column:
    """Format a timestamp as an ISO 8601 date, or return ``never`` if null."""
    return F.coalesce(F.date_format(instant, "yyyy-MM-dd"), F.lit(NEVER))


def iso_instant(instant: Column) -> Column:
    """Format a timestamp as ISO 8601, omitting fractional seconds if zero; ``never`` if null."""
    formatted = F.date_format(instant, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx")
    return F.coalesce(F.replace(formatted, F.lit(".000000"), F.lit("")), F.lit(NEVER))


def parse_day(text: Column) -> Column:
    """Parse a date in strict yyyy-MM-dd format, or return null if invalid."""
    return F.when(text.rlike(rf"\A{_ISO_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp (seconds and time zone required), or return null if invalid."""
    return F.when(
        text.rlike(rf"\A{_ISO_TIMESTAMP_PATTERN}\z"), text.try_cast("timestamp")
    )
