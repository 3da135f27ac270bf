"""Report on duplicate, late and out-of-order event delivery to the warehouse."""

from pyspark.sql import DataFrame

from handmill.functions.columns import named_exprs, struct_of
from handmill.functions.times import HOUR_MS, epoch_ms
from handmill.models.segments import IS_RESULT, LOG_ORDER
from handmill.operators.ordered_scan import Frame, OrderedScan, group_min, running_max
from handmill.storage.scratch import materialize

LATE_AFTER_MS = HOUR_MS


def get_latest_results(events: DataFrame) -> DataFrame:
    """Return the latest result record per hand, with delivery and distinct capture counts.

    Events with a null timestamp are treated as the oldest.
    """
    record = struct_of(
        ["event_id", "capture_id", "timestamp_ms", "community_cards", "results"]
    )
    return (
        events.where(f"{IS_RESULT} AND hand_id IS NOT NULL")
        .groupBy("hand_id")
        .agg(
            *named_exprs(
                latest=f"max_by({record}, {struct_of(LOG_ORDER)})",
                deliveries="count(*)",
                captures="count(DISTINCT capture_id)",
            )
        )
        .select("hand_id", "latest.*", "deliveries", "captures")
    )


def report_lateness(events: DataFrame, late_after_ms: int = LATE_AFTER_MS) -> DataFrame:
    """Report each capture's last load time, maximum delay, and late and out-of-order counts."""
    with_delay = events.selectExpr(
        "*", f"{epoch_ms('loaded_at')} - timestamp_ms AS delay_ms"
    )
    freshness = with_delay.groupBy("capture_id").agg(
        *named_exprs(
            events="count(*)",
            untimed="count_if(timestamp_ms IS NULL)",
            last_loaded_at="max(loaded_at)",
            max_delay_ms="max(delay_ms)",
            late=f"count_if(delay_ms > {late_after_ms})",
        )
    )
    out_of_order_counts = (
        _find_out_of_order_events(events).groupBy("capture_id").count()
    )
    return freshness.join(out_of_order_counts, "capture_id", "left").selectExpr(
        *freshness.columns, "coalesce(count, 0) AS out_of_order"
    )


def _find_out_of_order_events(events: DataFrame) -> DataFrame:
    """Return events that are older than an event in an earlier upload from the same capture.

    Only per-upload aggregates are sorted. Individual events are checked only in the few uploads
    whose oldest timestamp is below the high-water mark of earlier uploads.
    """
    upload_keys = ["capture_id", "loaded_at"]
    uploads = events.groupBy(*upload_keys).agg(
        *named_exprs(oldest_ms="min(timestamp_ms)", newest_ms="max(timestamp_ms)")
    )
    out_of_order_uploads = (
        OrderedScan.over(materialize(uploads), ["capture_id"], ["loaded_at"])
        .add(delivered_up_to_ms=running_max("newest_ms", Frame.BEFORE_ROW))
        .where("oldest_ms < delivered_up_to_ms")
    )
    watermarks = materialize(
        out_of_order_uploads.rows.select(*upload_keys, "delivered_up_to_ms")
    )
    return events.join(watermarks, upload_keys).where(
        "timestamp_ms < delivered_up_to_ms"
    )


def measure_clock_skew(events: DataFrame) -> DataFrame:
    """Measure clock skew between captures that logged the same hands.

    For each hand, the capture with the lowest id is the baseline. Offsets compare the times at
    which each capture first logged the result.
    """
    first_seen = (
        events.where(
            f"{IS_RESULT} AND hand_id IS NOT NULL AND timestamp_ms IS NOT NULL"
        )
        .groupBy("hand_id", "capture_id")
        .agg(*named_exprs(seen_ms="min(timestamp_ms)"))
    )
    pairs = (
        OrderedScan.over(materialize(first_seen), ["hand_id"], ["capture_id"])
        .add(base=group_min("struct(capture_id, seen_ms)"))
        .where("capture_id <> base.capture_id")
    )
    return pairs.rows.groupBy(
        "capture_id", *named_exprs(base_capture_id="base.capture_id")
    ).agg(
        *named_exprs(
            hand_count="count(*)",
            min_offset_ms="min(seen_ms - base.seen_ms)",
            avg_offset_ms="avg(seen_ms - base.seen_ms)",
            max_offset_ms="max(seen_ms - base.seen_ms)",
        )
    )
