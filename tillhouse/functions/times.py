"""Date and time expressions that are independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from tillhouse.functions import to_sql_literals

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_MINUTES_AND_SECONDS = r":[0-5][0-9](?::[0-5][0-9])?"
_24_HOUR_CLOCK = rf"\A(?:[01]?[0-9]|2[0-3]){_MINUTES_AND_SECONDS}\z"
_12_HOUR_CLOCK = rf"\A(?:0?[1-9]|1[0-2]){_MINUTES_AND_SECONDS} [AP]M\z"


def month_start(date_expr: str) -> str:
    """Truncate a date to the month, which is cheaper to group by than a formatted string."""
    return f"trunc({date_expr}, 'month')"


def year_month(date_expr: str) -> str:
    """Format a date as yyyy-MM."""
    return f"substring_index(string({date_expr}), '-', 2)"


def utc_date(timestamp_expr: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp_expr}) / 86400)))"


def hour_of_day(time_expr: str) -> str:
    """Extract the hour (0-23) from a time string such as 13:08 or 1:08:00 PM; null if invalid."""
    hour = f"int(substring_index({time_expr}, ':', 1))"
    return f"""CASE
        WHEN {time_expr} RLIKE {to_sql_literals(_24_HOUR_CLOCK)} THEN {hour}
        WHEN {time_expr} RLIKE {to_sql_literals(_12_HOUR_CLOCK)}
            THEN {hour} % 12 + IF(endswith({time_expr}, 'PM'), 12, 0) END"""


def instant(moment: datetime) -> str:
    """Convert a timezone-aware datetime to a constant SQL timestamp expression."""
    return f"timestamp_micros({(moment - _EPOCH) // timedelta(microseconds=1)})"


def from_micros(micros: int) -> datetime:
    """Convert a collected `unix_micros` value to a UTC datetime."""
    return _EPOCH + timedelta(microseconds=micros)
