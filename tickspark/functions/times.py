"""UTC timestamp utilities that are independent of the session time zone."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Patterns for an ISO 8601 datetime with optional fractional seconds, and for its zone offset.
_LOCAL_TIME = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?"
_ZONE = r"Z|[+-]\d\d:\d\d"

# Spark JSON reader and writer options that preserve microsecond timestamp precision.
JSON_TIME_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def to_utc_day(timestamp: datetime) -> date:
    return timestamp.astimezone(UTC).date()


def start_of_day(day: date) -> datetime:
    return datetime.combine(day, time(), UTC)


def parse_timestamp_sql(expr: str) -> str:
    """Build SQL that parses `expr` as an ISO 8601 timestamp, defaulting to UTC; invalid input yields null."""
    # Always append "Z"; the capture group includes it only if the input has no zone of its own.
    zoned_expr = (
        rf"regexp_extract(concat({expr}, 'Z'), r'^({_LOCAL_TIME}(?:{_ZONE}))Z?\z', 1)"
    )
    return f"try_cast({zoned_expr} AS TIMESTAMP_LTZ)"


def parse_timestamp(column: str) -> Column:
    """Parse an ISO 8601 string column as a timestamp; see `parse_timestamp_sql`."""
    return F.expr(parse_timestamp_sql(f"`{column}`"))


def period_offset_micros(timestamp: Column | str, period: timedelta) -> Column:
    """Return the offset of `timestamp` within its epoch-aligned period, in microseconds."""
    return F.pmod(F.unix_micros(timestamp), F.lit(to_micros(period)))


def period_start(timestamp: Column | str, period: timedelta) -> Column:
    return F.timestamp_micros(
        F.unix_micros(timestamp) - period_offset_micros(timestamp, period)
    )


def period_number(timestamp: Column | str, period: timedelta) -> Column:
    start_micros = F.unix_micros(timestamp) - period_offset_micros(timestamp, period)
    return F.call_function("div", start_micros, F.lit(to_micros(period)))


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def calendar_parts(timestamp: Column | str) -> dict[str, Column]:
    """Return the UTC `year`, `month`, `day` and `hour` as integer columns."""
    day = utc_date(timestamp)
    hour = F.pmod(period_number(timestamp, HOUR), F.lit(24)).cast("int")
    return {
        "year": F.year(day),
        "month": F.month(day),
        "day": F.dayofmonth(day),
        "hour": hour,
    }


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6
