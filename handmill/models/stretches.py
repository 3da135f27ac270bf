"""Find the time ranges of a log that must be resegmented when new events arrive.

The log is indexed by capture and minute. A block is a minute containing a deal plus the following
minutes without one. A hand spans at most its starting block and the next, and its first gap is
measured from the previous block. An event can therefore only affect hands that start within one
block of it, and segmenting those hands only requires the events within two blocks.

A second, day-level index prunes reads of the minute index, so the cost of a small incremental
batch doesn't grow with the size of the log.
"""

from pyspark.sql import DataFrame

from handmill.functions.arithmetic import floor_div
from handmill.functions.columns import any_flag, named_exprs, only_if
from handmill.functions.times import DAY_MS, MINUTE_MS
from handmill.models.segments import IS_DEAL, filter_hand_events
from handmill.operators.ordered_scan import (
    Frame,
    OrderedScan,
    running_max,
    running_min,
    running_sum,
)
from handmill.operators.pruning import prune_to_batch_days
from handmill.storage.scratch import materialize
from handmill.storage.warehouse import LIVE, Warehouse

_MINUTE_KEY = ["capture_id", "minute"]
_DAY_EXPR = f"{floor_div('minute', DAY_MS)} AS day"


def with_minute(df: DataFrame, epoch_ms_col: str) -> DataFrame:
    """Add a `minute` column: `epoch_ms_col` truncated to the minute, in epoch milliseconds."""
    return df.selectExpr(
        "*", f"{floor_div(epoch_ms_col, MINUTE_MS)} * {MINUTE_MS} AS minute"
    )


def index_minutes(events: DataFrame) -> DataFrame:
    """Return one row per capture and minute with hand events. Partial indexes can be merged."""
    events_by_minute = with_minute(filter_hand_events(events), "timestamp_ms").groupBy(
        *_MINUTE_KEY
    )
    return events_by_minute.agg(*named_exprs(has_deal=any_flag(IS_DEAL)))


class SurroundingRanges:
    """The time ranges of a log around a batch of events, computed from their minute indexes."""

    def __init__(self, log_index: DataFrame, batch_index: DataFrame):
        minute_index = (
            log_index.selectExpr("*", "false AS is_touched")
            .unionByName(batch_index.selectExpr("*", "true AS is_touched"))
            .groupBy(*_MINUTE_KEY)
            .agg(*named_exprs(has_deal="max(has_deal)", is_touched="max(is_touched)"))
        )
        touched_block = only_if("is_touched", "block")
        nearby_minutes = (
            OrderedScan.over(materialize(minute_index), ["capture_id"], ["minute"])
            .add(block=running_sum("has_deal"))
            .add(
                behind=running_max(touched_block),
                ahead=running_min(touched_block, Frame.FROM_ROW),
            )
            .derive(blocks_away="least(block - behind, ahead - block)")
            .where("blocks_away <= 2")
        )
        self._minutes = materialize(
            nearby_minutes.rows.select(*_MINUTE_KEY, "blocks_away")
        )

    def events(self, log: DataFrame) -> DataFrame:
        """Return the log's hand events in these ranges, which fully cover the affected hands."""
        pruned_events = prune_to_batch_days(
            filter_hand_events(log), "timestamp_ms", self._minutes, "minute"
        )
        events_in_range = with_minute(pruned_events, "timestamp_ms").join(
            self._minutes, _MINUTE_KEY, "left_semi"
        )
        return events_in_range.drop("minute")

    def within(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose `capture_id` and `minute` fall within these ranges."""
        pruned_df = prune_to_batch_days(df, "minute", self._minutes, "minute")
        return pruned_df.join(self._minutes, _MINUTE_KEY, "left_semi")

    def affected(self, segments: DataFrame) -> DataFrame:
        """Filter segments built from `events`, dropping possibly incomplete boundary segments."""
        affected_minutes = self._minutes.where("blocks_away <= 1")
        return (
            with_minute(segments, "start_ms")
            .join(affected_minutes, _MINUTE_KEY, "left_semi")
            .drop("minute")
        )


class LogIndex:
    """Persisted minute and day indexes for an incrementally loaded log."""

    def __init__(self, warehouse: Warehouse, name: str):
        self._minutes = warehouse.table(LIVE, f"{name}_minutes", clustered_by="minute")
        self._days = warehouse.table(LIVE, f"{name}_days")
        self.tables = [self._minutes, self._days]

    def rebuild(self, log: DataFrame) -> None:
        """Rebuild both indexes from `log`, overwriting their contents."""
        self._days.replace(_index_days(self._minutes.replace(index_minutes(log))))

    def extend(self, events: DataFrame, label: str = "") -> SurroundingRanges:
        """Index a batch of events, possibly already indexed, and return the ranges around them."""
        batch_index = self._minutes.append(index_minutes(events), label)
        self._days.append(_index_days(batch_index), label)
        return self.around(batch_index)

    def around(self, batch_index: DataFrame) -> SurroundingRanges:
        """Return the ranges around the given rows, which are already in the minute index."""
        # Three days with a deal on each side cover at least the two required blocks. There is only
        # one row per capture and day, so a regular window handles even the largest capture.
        running_window = "PARTITION BY capture_id ORDER BY day"
        range_window = "PARTITION BY capture_id ORDER BY block RANGE BETWEEN 3 PRECEDING AND 3 FOLLOWING"
        required_days = materialize(
            self._days.read()
            .selectExpr("*", "false AS is_touched")
            .unionByName(_index_days(batch_index).selectExpr("*", "true AS is_touched"))
            .groupBy("capture_id", "day")
            .agg(*named_exprs(has_deal="max(has_deal)", is_touched="max(is_touched)"))
            .selectExpr("*", f"sum(has_deal) OVER ({running_window}) AS block")
            .selectExpr(
                "capture_id",
                "day",
                f"max(is_touched) OVER ({range_window}) AS is_needed",
            )
            .where("is_needed")
        )
        pruned_minutes = prune_to_batch_days(
            self._minutes.read(), "minute", required_days, f"day * {DAY_MS}"
        )
        required_minutes = pruned_minutes.selectExpr("*", _DAY_EXPR).join(
            required_days, ["capture_id", "day"], "left_semi"
        )
        return SurroundingRanges(required_minutes.drop("day"), batch_index)


def _index_days(minute_index: DataFrame) -> DataFrame:
    minutes_by_day = minute_index.selectExpr("*", _DAY_EXPR).groupBy(
        "capture_id", "day"
    )
    return minutes_by_day.agg(*named_exprs(has_deal="max(has_deal)"))
