"""Date truncation for TIMESTAMP_NTZ values. Results are independent of the session time zone."""


def month_start(timestamp: str) -> str:
    """Return the first day of the timestamp's month."""
    return f"trunc(date({timestamp}), 'month')"


def week_of(timestamp: str) -> str:
    """Return the Monday of the timestamp's week."""
    return f"trunc(date({timestamp}), 'week')"
