"""Split event logs into segments, each running from one deal to the next.

A hand's id is known only when it ends, so the log has to be segmented by time. Each capture (the
log of one recording client) has its own clock and is segmented separately.
"""

from enum import Enum

from pyspark.sql import DataFrame

from handmill.codes import ACTION, DEAL, HAND_EVENT_TYPES, RESULT
from handmill.functions.columns import flag, is_in, named_exprs, only_if
from handmill.functions.times import second_boundaries_between
from handmill.operators.ordered_scan import (
    Frame,
    OrderedScan,
    position,
    lag,
    running_max,
    running_sum,
)

# A longer gap before an action suggests that the client lost events.
MAX_GAP_SECONDS = 20

LOG_ORDER = ("timestamp_ms", "event_id")

IS_DEAL = f"(api_type_id = {DEAL})"
IS_ACTION = f"(api_type_id = {ACTION})"
IS_RESULT = f"(api_type_id = {RESULT})"


class StartRule(Enum):
    """Rule that determines which deals start a new hand."""

    EVERY_DEAL = "every-deal"
    # A second deal without a result in between continues the hand.
    FIRST_DEAL_AFTER_RESULT = "first-deal-after-result"


def filter_hand_events(events: DataFrame) -> DataFrame:
    """Return the deal, action, street card and result events with a non-null timestamp."""
    return events.where(
        f"{is_in('api_type_id', HAND_EVENT_TYPES)} AND timestamp_ms IS NOT NULL"
    )


def scan_logs(events: DataFrame) -> OrderedScan:
    """Return a chronological scan of hand events, partitioned by capture."""
    return OrderedScan.over(filter_hand_events(events), ["capture_id"], LOG_ORDER)


def segment_logs(
    events: DataFrame, start_rule: StartRule = StartRule.EVERY_DEAL
) -> OrderedScan:
    """Number the segments of each log.

    Adds `is_hand_start`; `hand_sequence`, the number of hands started up to and including the
    row's millisecond; `log_position`; and `action_gap`, the gap in clock seconds before an
    action, which is 0 for other events.
    """
    return (
        _flag_hand_starts(scan_logs(events), start_rule)
        .add(
            log_position=position(),
            previous_ms=lag("timestamp_ms"),
            hand_sequence=running_sum("is_hand_start", Frame.THROUGH_TIES),
        )
        .derive(
            action_gap=f"""
                coalesce({only_if(IS_ACTION, second_boundaries_between("previous_ms", "timestamp_ms"))}, 0)"""
        )
    )


def _flag_hand_starts(log_scan: OrderedScan, start_rule: StartRule) -> OrderedScan:
    if start_rule is StartRule.EVERY_DEAL:
        return log_scan.derive(is_hand_start=flag(IS_DEAL))
    is_hand_in_progress = "coalesce(last_deal_ms > last_result_ms, false)"
    return log_scan.add(
        last_deal_ms=running_max(only_if(IS_DEAL, "timestamp_ms"), Frame.BEFORE_TIES),
        last_result_ms=running_max(
            only_if(IS_RESULT, "timestamp_ms"), Frame.BEFORE_TIES
        ),
    ).derive(is_hand_start=flag(f"{IS_DEAL} AND NOT {is_hand_in_progress}"))


def summarise_segments(
    events: DataFrame, start_rule: StartRule = StartRule.EVERY_DEAL, **extra_aggs: str
) -> DataFrame:
    """Return one row per capture and segment, with counts, timestamps, hand ids and `extra_aggs`.

    Segment 0 holds the events before a capture's first deal.
    """
    hand_id_position = only_if("hand_id IS NOT NULL", "log_position")
    return (
        segment_logs(events, start_rule)
        .rows.groupBy("capture_id", "hand_sequence")
        .agg(
            *named_exprs(
                events="count(*)",
                result_events=f"count_if({IS_RESULT})",
                start_ms="min(timestamp_ms)",
                end_ms="max(timestamp_ms)",
                max_action_interval="max(action_gap)",
                first_hand_id=f"min_by(hand_id, {hand_id_position})",
                last_hand_id=f"max_by(hand_id, {hand_id_position})",
                **extra_aggs,
            )
        )
    )
