"""Merge events into a deduplicated table, handling repeated and late-arriving events."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from handmill.functions.arithmetic import floor_div
from handmill.functions.columns import named_exprs, struct_of
from handmill.functions.times import HOUR_MS
from handmill.operators.pruning import prune_to_batch_days
from handmill.operators.task_sizes import small_tasks
from handmill.sources.schema import EVENT_IDENTITY
from handmill.storage.scratch import materialize
from handmill.storage.table import Table

_EVENT_KEY = struct_of(EVENT_IDENTITY)
_HOUR_EXPR = floor_div("timestamp_ms", HOUR_MS)


def merge_events(target: Table, incoming: DataFrame, label: str = "") -> None:
    """Atomically insert the incoming events that are not already in the target table.

    Events are compared by capture and full payload rather than by hash, using null-safe equality.
    If the table is clustered by `timestamp_ms`, only days with incoming events are scanned.
    """
    new_events = incoming.select(*EVENT_IDENTITY).distinct()
    existing_count = 0
    if target.exists():
        candidates, existing_count = _find_match_candidates(target.read(), incoming)
        existing_keys = candidates.select(
            *named_exprs(known_ms="timestamp_ms", known=_EVENT_KEY)
        )
        join_condition = expr(f"timestamp_ms <=> known_ms AND {_EVENT_KEY} = known")
        new_events = new_events.join(existing_keys, join_condition, "left_anti")
    with small_tasks(incoming.sparkSession, max(incoming.count(), existing_count)):
        target.append(new_events, label)


def _find_match_candidates(
    existing: DataFrame, incoming: DataFrame
) -> tuple[DataFrame, int]:
    """Return the existing events to deduplicate against, and the row count after pruning by day.

    Duplicates share a capture and timestamp, so most of a large table can be skipped.
    """
    hours = materialize(
        incoming.select(*named_exprs(capture="capture_id", hour=_HOUR_EXPR)).distinct()
    )
    pruned = prune_to_batch_days(existing, "timestamp_ms", hours, f"hour * {HOUR_MS}")
    join_condition = expr(f"capture_id = capture AND {_HOUR_EXPR} <=> hour")
    return pruned.join(hours, join_condition, "left_semi"), pruned.count()
