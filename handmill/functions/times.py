"""Conversions between epoch values and UTC timestamps, independent of the session time zone."""

from handmill.functions.arithmetic import floor_div

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def from_epoch_ms(milliseconds: str) -> str:
    """Convert epoch milliseconds to `timestamp_ntz`, returning null on overflow."""
    return f"try_add({_EPOCH}, try_multiply(INTERVAL '0.001' SECOND, {milliseconds}))"


def epoch_us(timestamp: str) -> str:
    """Convert a `timestamp_ntz` to epoch microseconds."""
    return f"(({timestamp} - {_EPOCH}) div INTERVAL '0.000001' SECOND)"


def epoch_ms(timestamp: str) -> str:
    """Convert a `timestamp_ntz` to epoch milliseconds, rounding down."""
    return floor_div(epoch_us(timestamp), 1000)


def second_boundaries_between(start_ms: str, end_ms: str) -> str:
    """Count the second boundaries crossed between two times; 0.9 s to 1.1 s returns 1."""
    return f"({floor_div(end_ms, SECOND_MS)} - {floor_div(start_ms, SECOND_MS)})"


def month_start(timestamp: str) -> str:
    """Return the first day of a timestamp's calendar month."""
    return f"trunc(date({timestamp}), 'MONTH')"
