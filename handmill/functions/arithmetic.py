"""Sum and ratio expressions that handle empty groups and division by zero."""

RATIO_DECIMALS = 4


def total(value: str) -> str:
    """Sum `value` over the group, returning 0 if there are no non-null values."""
    return f"coalesce(sum({value}), 0)"


def ratio(dividend: str, divisor: str) -> str:
    """Return the quotient as a double, or 0 if the divisor is 0 or either operand is null."""
    return f"coalesce(try_divide({dividend}, {divisor}), 0D)"


def rounded_ratio(dividend: str, divisor: str) -> str:
    """Return `ratio` rounded half away from zero to four decimal places."""
    return f"round({ratio(dividend, divisor)}, {RATIO_DECIMALS})"


def capped_ratio(dividend: str, divisor: str) -> str:
    """Return `rounded_ratio` capped at 1. A zero divisor returns 0, not the cap."""
    return f"least({rounded_ratio(dividend, divisor)}, 1D)"


def floor_div(value: str, divisor: int) -> str:
    """Floor-divide integers, with exact results for negative and 64-bit values."""
    return f"(({value}) div {divisor} - if(({value}) % {divisor} < 0, 1, 0))"
