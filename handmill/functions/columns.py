"""Convert SQL expressions to aliased columns, and Python values to SQL."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr


def named_exprs(**expressions: str) -> list[Column]:
    """Build aliased columns for `select` and `agg`.

    For example, `named_exprs(hands="count(*)")` produces `count(*) AS hands`.
    """
    return [expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def literal(value: int | float | str) -> str:
    """Format a number or string as a SQL literal."""
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return repr(value)


def is_in(value: str, choices: Iterable[int | str]) -> str:
    """Check whether `value` is in `choices`. A null value returns null."""
    return f"({value} IN ({', '.join(map(literal, choices))}))"


def decode(value: str, mapping: Mapping, default: str = "NULL") -> str:
    """Build a CASE expression that looks up `value` in a small mapping."""
    cases = " ".join(f"WHEN {literal(k)} THEN {literal(v)}" for k, v in mapping.items())
    return f"CASE {value} {cases} ELSE {default} END"


def flag(condition: str) -> str:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return f"if({condition}, 1, 0)"


def any_flag(condition: str) -> str:
    """Aggregate to 1 if the condition is true for any row in the group, otherwise 0."""
    return f"max({flag(condition)})"


def only_if(condition: str, value: str) -> str:
    """Return `value` if the condition is true, otherwise null so that aggregates skip the row."""
    return f"if({condition}, {value}, NULL)"


def struct_of(columns: Iterable[str]) -> str:
    """Combine columns into a struct. Structs compare field by field, treating nulls as equal."""
    return f"struct({', '.join(columns)})"
