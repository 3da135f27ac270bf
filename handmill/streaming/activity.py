"""Live tables built from the event log: assembled hands, hourly activity and play sessions."""

from pyspark.sql import DataFrame

from handmill.functions.arithmetic import floor_div, total
from handmill.functions.columns import flag, named_exprs, only_if
from handmill.functions.times import HOUR_MS, MINUTE_MS, from_epoch_ms
from handmill.models.segments import (
    IS_ACTION,
    IS_DEAL,
    IS_RESULT,
    LOG_ORDER,
    MAX_GAP_SECONDS,
    filter_hand_events,
    summarise_segments,
)
from handmill.models.stretches import LogIndex
from handmill.operators.ordered_scan import (
    Frame,
    OrderedScan,
    group_max,
    group_sum,
    running_max,
    running_sum,
)
from handmill.operators.pruning import prune_to_batch_days
from handmill.session import run_concurrently
from handmill.storage.scratch import materialize
from handmill.storage.warehouse import LIVE, Warehouse
from handmill.streaming.live_table import LiveTable

SESSION_GAP_MS = 30 * MINUTE_MS


class AssembledHands(LiveTable):
    """One row per complete, valid hand in each capture, updated as late events arrive.

    A late event can complete a hand, split it, or fill or reveal a gap, so the columns needed for
    segmentation are persisted. Each batch re-segments only the hands around its own events.
    """

    name = "assembled_hands"
    columns = ("capture_id", *LOG_ORDER, "api_type_id", "hand_id", "pot")
    key = ("capture_id", "start_ms")

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self._log = warehouse.table(
            LIVE, "assembled_hands_log", clustered_by="timestamp_ms"
        )
        self._index = LogIndex(warehouse, self.name)
        self.all_tables += [self._log, *self._index.tables]

    def transform(self, events: DataFrame) -> DataFrame:
        """Filter to hand events and select the columns needed for hand assembly."""
        return filter_hand_events(events).select(*self.columns)

    def apply(self, batch: DataFrame, label: str) -> None:
        """Append the events, then upsert the affected hands that are valid and delete the rest."""
        affected_ranges, _ = run_concurrently(
            batch.sparkSession,
            [
                lambda: self._index.extend(batch, label),
                lambda: self._log.append(batch, label),
            ],
        )
        segments = summarise_segments(
            materialize(affected_ranges.events(self._log.read())),
            actions=f"count_if({IS_ACTION})",
            max_pot="max(coalesce(pot, 0))",
        )
        hands = affected_ranges.affected(
            segments.where("hand_sequence > 0")
        ).selectExpr(
            *self.key,
            "first_hand_id AS hand_id",
            "end_ms",
            "events",
            "actions",
            "max_pot",
            f"first_hand_id IS NULL OR max_action_interval > {MAX_GAP_SECONDS} AS is_unsound",
        )
        self.table.upsert(hands, label, deleted="is_unsound")


class HourlyActivity(LiveTable):
    """Traffic and gameplay counts per UTC hour of event time."""

    name = "hourly_activity"
    columns = ("capture_id", "timestamp_ms", "api_type_id", "bet_chip")
    key = ("hour_ms",)

    _COUNTS = {
        "deals": f"count_if({IS_DEAL})",
        "actions": f"count_if({IS_ACTION})",
        "result_events": f"count_if({IS_RESULT})",
        "chips_bet": total(only_if(IS_ACTION, "bet_chip")),
    }

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self._by_capture = warehouse.table(
            LIVE, "hourly_activity_by_capture", "hour_ms"
        )
        self.all_tables.append(self._by_capture)

    def transform(self, events: DataFrame) -> DataFrame:
        """Drop events with a null timestamp and assign the rest to hourly buckets."""
        hour_expr = f"{floor_div('timestamp_ms', HOUR_MS)} * {HOUR_MS} AS hour_ms"
        return events.where("timestamp_ms IS NOT NULL").selectExpr(
            hour_expr, *self.columns
        )

    def apply(self, batch: DataFrame, label: str) -> None:
        """Append the batch's counts by hour and capture, then re-aggregate the affected hours."""
        batch_counts = batch.groupBy("hour_ms", "capture_id").agg(
            *named_exprs(events="count(*)", **self._COUNTS)
        )
        affected_hours = self._by_capture.append(batch_counts, label).select("hour_ms")
        totals = (
            prune_to_batch_days(
                self._by_capture.read(), "hour_ms", affected_hours, "hour_ms"
            )
            .groupBy("hour_ms")
            .agg(
                *named_exprs(
                    hour_start=from_epoch_ms("hour_ms"),
                    events="sum(events)",
                    captures="count(DISTINCT capture_id)",
                    **{metric: f"sum({metric})" for metric in self._COUNTS},
                )
            )
        )
        self.table.upsert(
            totals.join(affected_hours.distinct(), "hour_ms", "left_semi"), label
        )

    def read(self) -> DataFrame:
        """Return one row per hour that has events."""
        return self.table.read().drop("hour_ms")


class PlaySessions(LiveTable):
    """Play sessions per capture, split on inactivity gaps longer than 30 minutes."""

    name = "play_sessions"
    columns = ("capture_id", "timestamp_ms", "api_type_id")
    key = ("capture_id", "start_ms")
    clustered_by = "start_ms"

    def transform(self, events: DataFrame) -> DataFrame:
        """Drop events with a null timestamp."""
        return events.where("timestamp_ms IS NOT NULL").select(*self.columns)

    def apply(self, batch: DataFrame, label: str) -> None:
        """Merge the batch with existing sessions on the affected days, deleting superseded ones.

        A capture's events in the same 30-minute bucket always share a session, so the batch is
        pre-aggregated to one partial session per capture and bucket before any shuffle or sort.
        """
        partials = (
            batch.groupBy(
                "capture_id",
                *named_exprs(half_hour=floor_div("timestamp_ms", SESSION_GAP_MS)),
            )
            .agg(
                *named_exprs(
                    start_ms="min(timestamp_ms)",
                    end_ms="max(timestamp_ms)",
                    events="count(*)",
                    deals=f"count_if({IS_DEAL})",
                    is_new="true",
                )
            )
            .drop("half_hour")
        )
        if self.table.exists():
            partials = materialize(partials)
            bounds_expr = f"explode(array(start_ms - {SESSION_GAP_MS}, end_ms + {SESSION_GAP_MS})) AS ms"
            bounds = partials.selectExpr(bounds_expr)
            pruned = prune_to_batch_days(
                self.table.read(), "start_ms", bounds, "ms", until_ms="end_ms"
            )
            existing = pruned.join(
                partials.select("capture_id").distinct(), "capture_id", "left_semi"
            )
            partials = partials.unionByName(existing.selectExpr("*", "false AS is_new"))
        self.table.upsert(
            _merge_partial_sessions(materialize(partials)), label, deleted="is_absorbed"
        )


def _merge_partial_sessions(partials: DataFrame) -> DataFrame:
    """Return new and updated sessions, plus tombstones for existing sessions merged into them."""
    is_session_start = f"coalesce(start_ms - reached_ms > {SESSION_GAP_MS}, true)"
    merged = (
        OrderedScan.over(partials, ["capture_id"], ["start_ms", "is_new"])
        .add(reached_ms=running_max("end_ms", Frame.BEFORE_ROW))
        .add(session=running_sum(flag(is_session_start)))
        .add(
            within=["session"],
            is_changed=group_max("is_new"),
            last_ms=group_max("end_ms"),
            all_events=group_sum("events"),
            all_deals=group_sum("deals"),
        )
        .where(f"is_changed AND ({is_session_start} OR NOT is_new)")
    )
    return merged.rows.selectExpr(
        "capture_id",
        "start_ms",
        "last_ms AS end_ms",
        "all_events AS events",
        "all_deals AS deals",
        f"NOT {is_session_start} AS is_absorbed",
    )
