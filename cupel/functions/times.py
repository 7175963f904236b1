"""Parsing, arithmetic and formatting of UTC timestamps.

Timestamps are `timestamp_ntz`. Spark's `date_format`, `date_trunc` and `timestampdiff` are avoided
here because they convert through the session time zone, which shifts values that fall in a
daylight saving time gap.
"""

from datetime import datetime

from cupel.functions.expressions import Expr

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d"


def _cast_if_matches(text: Expr, pattern: str, sql_type: str) -> Expr:
    return rf"IF({text} RLIKE r'\A{pattern}\z', try_cast({text} AS {sql_type}), NULL)"


def parse_iso_time(text: Expr) -> Expr:
    """Parse a timestamp like `2025-04-01T09:30:00`, or return null if invalid.

    Fractional seconds and a trailing `Z` are optional.
    """
    return _cast_if_matches(
        text, rf"{_DATE_PATTERN}T{_TIME_PATTERN}(\.\d{{1,6}})?Z?", "TIMESTAMP_NTZ"
    )


def parse_plain_time(text: Expr) -> Expr:
    """Parse a timestamp like `2025-04-01 09:30:00`, or return null if invalid."""
    return _cast_if_matches(text, f"{_DATE_PATTERN} {_TIME_PATTERN}", "TIMESTAMP_NTZ")


def parse_leading_date(text: Expr) -> Expr:
    """Parse a string's `yyyy-MM-dd` prefix as a date, or return null if invalid."""
    return _cast_if_matches(f"left({text}, 10)", _DATE_PATTERN, "DATE")


def parse_load_date(text: Expr) -> Expr:
    """Parse a `yyyyMMdd` date, or return null if invalid."""
    iso_date = (
        f"concat_ws('-', left({text}, 4), substr({text}, 5, 2), substr({text}, 7))"
    )
    return _cast_if_matches(iso_date, _DATE_PATTERN, "DATE")


def format_load_date(date: Expr) -> Expr:
    """Format a date or timestamp as `yyyyMMdd`."""
    return f"replace(CAST(CAST({date} AS DATE) AS STRING), '-', '')"


def time_literal(timestamp: datetime) -> Expr:
    """Build a `TIMESTAMP_NTZ` literal."""
    return f"TIMESTAMP_NTZ '{timestamp.isoformat()}'"


def seconds_between(start: Expr, end: Expr) -> Expr:
    """Return `end` minus `start` in seconds, as a decimal with microsecond precision."""
    return f"CAST({end} - {start} AS DECIMAL(18, 6))"


def epoch_seconds(timestamp: Expr) -> Expr:
    """Return the seconds since the Unix epoch as an exact decimal."""
    return seconds_between(time_literal(datetime(1970, 1, 1)), timestamp)


def week_start(date: Expr) -> Expr:
    """Return the Monday on or before a date or timestamp."""
    return f"date_sub(CAST({date} AS DATE), weekday(CAST({date} AS DATE)))"


def format_plain_time(timestamp: Expr) -> Expr:
    """Format a timestamp like `2025-04-01 09:30:00`, truncated to seconds."""
    return f"substring_index(CAST({timestamp} AS STRING), '.', 1)"


def format_report_time(timestamp: Expr) -> Expr:
    """Format a timestamp like `2025-04-01T09:30:00.123Z`, truncated to milliseconds."""
    millis = f"rpad(split_part(CAST({timestamp} AS STRING), '.', 2), 3, '0')"
    return (
        f"concat(replace({format_plain_time(timestamp)}, ' ', 'T'), '.', {millis}, 'Z')"
    )


def format_minutes(start: Expr, end: Expr) -> Expr:
    """Format a duration like `3.25 min`, rounded to two decimals, or return null if negative."""
    minutes = f"round({seconds_between(start, end)} / 60, 2)"
    return f"IF({end} >= {start}, concat(CAST({minutes} AS STRING), ' min'), NULL)"


def parse_minutes(text: Expr) -> Expr:
    """Parse the minutes from a duration like `3.25 min`, or return null if invalid."""
    return rf"try_cast(regexp_extract({text}, r'\A(\d+\.\d\d) min\z', 1) AS DOUBLE)"
