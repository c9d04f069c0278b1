"""UTC date and time expressions that are independent of the session time zone."""

from __future__ import annotations

MICROS_PER_DAY = 24 * 60 * 60 * 1_000_000


def utc_day(timestamp: str) -> str:
    """Return an expression for the UTC date."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))"


def utc_month(timestamp: str) -> str:
    """Return an expression for the first day of the UTC month."""
    return f"trunc({utc_day(timestamp)}, 'month')"


def utc_year(timestamp: str) -> str:
    """Return an expression for the UTC calendar year."""
    return f"year({utc_day(timestamp)})"


def micros_between(start: str, end: str) -> str:
    """Return an expression for the elapsed microseconds, unaffected by daylight saving time."""
    return f"(unix_micros({end}) - unix_micros({start}))"
