"""UTC date helpers, computed from epoch time so that results are independent of the session time zone."""

HOUR_MICROS = 3_600_000_000
DAY_MICROS = 24 * HOUR_MICROS


def utc_day(timestamp: str) -> str:
    midnight_micros = (
        f"unix_micros({timestamp}) - pmod(unix_micros({timestamp}), {DAY_MICROS}L)"
    )
    return f"date_from_unix_date(cast(({midnight_micros}) DIV {DAY_MICROS}L AS int))"


def utc_week(timestamp: str) -> str:
    """Truncate a timestamp to the Monday of its UTC week."""
    return f"trunc({utc_day(timestamp)}, 'week')"


def utc_month(timestamp: str) -> str:
    return f"trunc({utc_day(timestamp)}, 'month')"


def micros_between(start: str, end: str) -> str:
    return f"(unix_micros({end}) - unix_micros({start}))"


def epoch_period_index(timestamp: str, hours: int) -> str:
    """Return the number of complete `hours`-long periods between the Unix epoch and `timestamp`."""
    period_micros = f"{hours * HOUR_MICROS}L"
    return f"((unix_micros({timestamp}) - pmod(unix_micros({timestamp}), {period_micros})) DIV {period_micros})"
