"""Incrementally update a stored hands table with late-arriving events."""

from pyspark.sql import DataFrame

from handmill.models.segments import filter_hand_events
from handmill.models.staging import (
    select_staging_inputs,
    deduplicate_staged_hands,
    stage_hands,
)
from handmill.models.stretches import LogIndex, with_minute
from handmill.plans.changes import compare_by_key
from handmill.session import run_concurrently
from handmill.storage.scratch import materialize
from handmill.storage.warehouse import LIVE, Warehouse


def build_hands(events: DataFrame) -> DataFrame:
    """Build staged hands from an event log, deduplicated to one row per hand."""
    return deduplicate_staged_hands(
        stage_hands(select_staging_inputs(events, hands=True))
    )


class HandIndex:
    """Persisted indexes for finding the hands an event can affect and locating them in the log."""

    def __init__(self, warehouse: Warehouse, name: str):
        self._minutes = LogIndex(warehouse, name)
        self._namings = warehouse.table(LIVE, f"{name}_namings", clustered_by="minute")

    def rebuild(self, events: DataFrame) -> None:
        """Rebuild the indexes from `events`, replacing any existing entries."""
        run_concurrently(
            events.sparkSession,
            [
                lambda: self._minutes.rebuild(events),
                lambda: self._namings.replace(_namings(events)),
            ],
        )

    def affected_by(
        self, late_events: DataFrame, events: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Index late events and return the affected `hand_id`s and the events to rebuild them from.

        A late event can complete, split or invalidate adjacent hands, so every hand referenced
        nearby is treated as affected, in all captures that logged it. `events` must include
        `late_events` and is scanned once, for the relevant days only. The returned events may also
        contain parts of other hands.
        """
        affected_ranges, _ = run_concurrently(
            events.sparkSession,
            [
                lambda: self._minutes.extend(late_events),
                lambda: self._namings.append(_namings(late_events)),
            ],
        )
        hand_locations = self._namings.read()
        affected_ids = materialize(
            affected_ranges.within(hand_locations).select("hand_id").distinct()
        )
        minutes = hand_locations.join(affected_ids, "hand_id", "left_semi").selectExpr(
            "capture_id", "minute", "0 AS has_deal"
        )
        return affected_ids, materialize(
            self._minutes.around(materialize(minutes)).events(events)
        )


class IncrementalHands:
    """Maintains a table with one row per hand, along with its `HandIndex`."""

    def __init__(self, warehouse: Warehouse, name: str = "repaired_hands"):
        self.table = warehouse.keyed_table(LIVE, name, ["hand_id"])
        self._index = HandIndex(warehouse, name)

    def rebuild(self, events: DataFrame) -> DataFrame:
        """Overwrite the table with `build_hands(events)`, rebuild the index and return the hands."""
        hands, _ = run_concurrently(
            events.sparkSession,
            [
                lambda: self.table.replace(build_hands(events)),
                lambda: self._index.rebuild(events),
            ],
        )
        return hands

    def repair(self, events: DataFrame, late_events: DataFrame) -> None:
        """Insert, update and delete stored hands so the table matches `build_hands(events)`.

        `events` must include `late_events`, and the table must already reflect all other events.
        Only changed rows are written, so a repair is idempotent and safe to retry after a failure.
        """
        affected_ids, affected_events = self._index.affected_by(late_events, events)
        existing, restaged = (
            hands.join(affected_ids, "hand_id", "left_semi")
            for hands in (self.table.read(), build_hands(affected_events))
        )
        changes = compare_by_key(existing, restaged, "hand_id").where(
            "change <> 'unchanged'"
        )
        updates = changes.selectExpr(
            "* EXCEPT (change)", "change = 'deleted' AS is_gone"
        )
        self.table.upsert(updates, deleted="is_gone")


def _namings(events: DataFrame) -> DataFrame:
    """Return the distinct captures and minutes in which each `hand_id` appears."""
    events_with_hand_id = with_minute(
        filter_hand_events(events).where("hand_id IS NOT NULL"), "timestamp_ms"
    )
    return events_with_hand_id.select("hand_id", "capture_id", "minute").distinct()
