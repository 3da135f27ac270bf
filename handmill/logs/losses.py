"""Report which log segments staging keeps and which it drops."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from handmill.functions.arithmetic import total
from handmill.functions.columns import named_exprs, only_if
from handmill.models.segments import (
    IS_DEAL,
    MAX_GAP_SECONDS,
    StartRule,
    summarise_segments,
)

GAP_LIMITS = (20, 30, 60)


def classify_segments(
    events: DataFrame, max_gap_seconds: int = MAX_GAP_SECONDS
) -> DataFrame:
    """Return one row per segment, with a status explaining why it is kept or dropped."""
    status = f"""
        CASE WHEN hand_sequence = 0 THEN 'before_first_deal'
             WHEN max_action_interval > {max_gap_seconds} THEN 'long_gap'
             WHEN first_hand_id IS NULL THEN 'no_hand_id'
             WHEN first_hand_id <> last_hand_id THEN 'merged'
             ELSE 'ok'
        END"""
    return summarise_segments(events).select("*", *named_exprs(status=status))


def segment_by_first_deal(events: DataFrame) -> DataFrame:
    """Return one row per hand, starting each at the first deal after a result; gaps are ignored."""
    segments = summarise_segments(
        events, StartRule.FIRST_DEAL_AFTER_RESULT, deals=f"count_if({IS_DEAL})"
    )
    return segments.where("hand_sequence > 0").selectExpr(
        "capture_id",
        "hand_sequence",
        "events",
        "deals",
        "result_events",
        "start_ms",
        "end_ms",
        "first_hand_id AS hand_id",
    )


def sweep_gap_limits(
    events: DataFrame, limits: Sequence[int] = GAP_LIMITS
) -> DataFrame:
    """Count kept and dropped segments per capture and gap limit, segmenting the log only once."""
    segments_by_limit = (
        summarise_segments(events)
        .where("hand_sequence > 0")
        .selectExpr("*", f"explode(array({', '.join(map(str, limits))})) AS gap_limit")
        .selectExpr("*", "max_action_interval <= gap_limit AS kept")
    )
    return segments_by_limit.groupBy("capture_id", "gap_limit").agg(
        *named_exprs(
            kept_segments="count_if(kept)",
            dropped_segments="count_if(NOT kept)",
            kept_hands=f"count(DISTINCT {only_if('kept', 'first_hand_id')})",
            dropped_events=total(only_if("NOT kept", "events")),
            dropped_share="count_if(NOT kept) / count(*)",
        )
    )
