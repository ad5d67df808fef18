"""Timestamp parsing and arithmetic. All functions use UTC, regardless of the session time zone."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlake.functions.text import as_column, quoted

SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = SECONDS_PER_DAY * MICROS_PER_SECOND

# Inclusive upper bound of each delivery-time bucket, in days. Larger values go to an overflow bucket.
DELIVERY_BUCKET_ENDS = (3, 7, 14, 30)

_YEAR = "(?!0000)[0-9]{4}"
_DATE = f"{_YEAR}-[0-9]{{2}}-[0-9]{{2}}"
_TIME = "[0-9]{2}:[0-9]{2}:[0-9]{2}"
_FLEXIBLE_TIME = "[ T][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?"
_OFFSET = "(Z|[+-][0-9]{2}:[0-9]{2})"
_ISO_TIME = f"^ *{_YEAR}(-[0-9]{{2}}(-[0-9]{{2}}({_FLEXIBLE_TIME}{_OFFSET}?)?)?)? *$"

WHOLE_SECONDS_PATTERN = rf"\A{_DATE} {_TIME}\z"
STRICT_PATTERN = rf"\A{_DATE} {_TIME}([.][0-9]{{1,6}})?\z"


def parse_time(column: str) -> Column:
    """Parse an ISO 8601 string column as a timestamp, returning null for invalid values.

    Accepts `yyyy`, `yyyy-MM`, `yyyy-MM-dd`, and a date and time separated by a space or `T`.
    Surrounding spaces are ignored, omitted fields default to their minimum, and values without an
    offset are treated as UTC. Full-length timestamps are the common case, so they skip the regex.
    Non-UTC sessions need an explicit offset; Spark resolves that branch at planning time.
    """
    column_sql = quoted(column)
    is_full_length = f"octet_length({column_sql}) = 19 AND instr({column_sql}, '-') = 5 AND {column_sql} >= '0001'"
    iso_sql = (
        f"IF({is_full_length} OR {column_sql} RLIKE '{_ISO_TIME}', {column_sql}, NULL)"
    )
    offset = f"coalesce(regexp_substr({column_sql}, '{_OFFSET}'), 'Z')"
    with_offset = f"CAST(try_cast({iso_sql} AS TIMESTAMP_NTZ) AS STRING) || {offset}"
    is_utc_session = "current_timezone() IN ('UTC', 'Etc/UTC')"
    return F.expr(
        f"try_cast(IF({is_utc_session}, {iso_sql}, {with_offset}) AS TIMESTAMP_LTZ)"
    )


def parse_strict_time(column: str) -> Column:
    """Like `parse_time`, but accept only `yyyy-MM-dd HH:mm:ss` with up to six fractional digits."""
    return F.when(F.col(quoted(column)).rlike(STRICT_PATTERN), parse_time(column))


def utc_midnight(day: str) -> Column:
    """Return midnight UTC on the given `yyyy-MM-dd` date."""
    return F.lit(f"{day} 00:00:00Z").cast("timestamp_ltz")


def day_number(timestamp: Column | str) -> Column:
    """Return the number of days from 1970-01-01 to the timestamp's date."""
    return F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(day_number(timestamp))


def month_number(timestamp: Column | str) -> Column:
    """Return the months since January of year 0, a compact key that supports month arithmetic."""
    date = utc_date(timestamp)
    return F.year(date) * 12 + F.month(date) - 1


def month_label(month_index: Column | str) -> Column:
    """Format a `month_number` as `yyyy-MM`."""
    month_index = as_column(month_index)
    return _format_year_month(F.floor(month_index / 12), month_index % 12 + 1)


def year_month(timestamp: Column | str) -> Column:
    """Format a timestamp as `yyyy-MM`."""
    date = utc_date(timestamp)
    return _format_year_month(F.year(date), F.month(date))


def _format_year_month(year: Column, month: Column) -> Column:
    year = F.lpad(year.cast("string"), 4, "0")
    month = F.lpad(month.cast("string"), 2, "0")
    return F.concat(year, F.lit("-"), month)


def truncate_to_minute(timestamp: Column | str) -> Column:
    return F.timestamp_seconds(F.floor(F.unix_seconds(timestamp) / 60) * 60)


def _format_time_of_day(timestamp: Column | str) -> Column:
    second_of_day = F.pmod(F.unix_seconds(timestamp), SECONDS_PER_DAY)
    hours = F.floor(second_of_day / 3600)
    minutes = F.floor(second_of_day / 60) % 60
    return F.format_string("%02d:%02d:%02d", hours, minutes, second_of_day % 60)


def minute_label(timestamp: Column | str) -> Column:
    """Format a timestamp to the minute, e.g. `2018-03-04 05:06 UTC`."""
    hour_minute = F.substring(_format_time_of_day(timestamp), 1, 5)
    return F.concat(
        utc_date(timestamp).cast("string"), F.lit(" "), hour_minute, F.lit(" UTC")
    )


def iso_label(timestamp: Column | str) -> Column:
    """Format a timestamp as ISO 8601, e.g. `2018-03-04T05:06:07Z`."""
    return F.concat(
        utc_date(timestamp).cast("string"),
        F.lit("T"),
        _format_time_of_day(timestamp),
        F.lit("Z"),
    )


def calendar_days(start: Column | str, end: Column | str) -> Column:
    """Count calendar days from `start` to `end`, e.g. 1 from 23:00 to 01:00 the next day."""
    return day_number(end) - day_number(start)


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def elapsed_days(start: Column | str, end: Column | str) -> Column:
    """Count 24-hour periods, truncated towards zero, e.g. 0 from 23:00 to 01:00 the next day."""
    return F.call_function(
        "div", elapsed_micros(start, end), F.lit(MICROS_PER_DAY)
    ).cast("int")


def delivery_bucket(
    days: Column | str, upper_bounds: Sequence[int] = DELIVERY_BUCKET_ENDS
) -> Column:
    """Bucket a day count as `0-3 days`, `4-7 days` ... `30+ days`, or null if it is negative."""
    days = as_column(days)
    label = F.when(days > upper_bounds[-1], f"{upper_bounds[-1]}+ days")
    for lower, upper in zip([0, *(bound + 1 for bound in upper_bounds)], upper_bounds):
        label = label.when(days.between(lower, upper), f"{lower}-{upper} days")
    return label
