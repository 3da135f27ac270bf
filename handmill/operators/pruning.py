"""Prune a table scan to the days that an incoming batch can affect."""

from pyspark.sql import DataFrame

from handmill.functions.arithmetic import floor_div
from handmill.functions.times import DAY_MS

_MAX_DAYS = 20_000
_MAX_RANGES = 32


def prune_to_batch_days(
    table_df: DataFrame,
    table_ms: str,
    batch_df: DataFrame,
    batch_ms: str,
    until_ms: str | None = None,
) -> DataFrame:
    """Return a superset of the table rows whose timestamp falls on a day present in the batch.

    Timestamps are epoch milliseconds, and null is treated as a separate day. The predicate is a few
    literal ranges, so Parquet statistics can be used to skip the other days. It may match extra
    rows, so it pre-filters a join but doesn't replace one. With `until_ms`, a table row spans
    every day from `table_ms` through `until_ms`.
    """
    day_rows = (
        batch_df.selectExpr(floor_div(batch_ms, DAY_MS)).distinct().take(_MAX_DAYS + 1)
    )
    if len(day_rows) > _MAX_DAYS:
        return table_df
    days = sorted(day for (day,) in day_rows if day is not None)
    conditions = [
        f"{until_ms or table_ms} >= {start * DAY_MS} AND {table_ms} < {(end + 1) * DAY_MS}"
        for start, end in _merge_day_ranges(days)
    ]
    if len(days) < len(day_rows):
        conditions.append(f"{table_ms} IS NULL")
    return table_df.where(" OR ".join(conditions) or "false")


def _merge_day_ranges(days: list[int]) -> list[tuple[int, int]]:
    """Merge sorted days into at most `_MAX_RANGES` ranges, splitting at the largest gaps."""
    gaps = [
        (day, next_day) for day, next_day in zip(days, days[1:]) if next_day > day + 1
    ]
    largest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_RANGES - 1]
    )
    bounds = [*days[:1], *(day for gap in largest_gaps for day in gap), *days[-1:]]
    return list(zip(bounds[::2], bounds[1::2]))
