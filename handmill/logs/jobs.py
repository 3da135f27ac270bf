"""Jobs that run the log reports on the events in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from handmill.logs import delivery, losses, ordering, recovery
from handmill.models.staging import HAND_ORDER, stage_hand_events
from handmill.sources.inputs import read_events
from handmill.storage.scratch import materialize


def hand_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each log segment between deals by the reason it is kept or dropped."""
    return losses.classify_segments(read_events(spark, data_dir))


def hand_segments_first_deal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment logs into hands using the stricter rule that a deal must follow a result."""
    return losses.segment_by_first_deal(read_events(spark, data_dir))


def gap_limit_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each capture's data loss at gap limits of 20, 30 and 60 seconds."""
    return losses.sweep_gap_limits(read_events(spark, data_dir))


def global_event_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order hand events globally, adding each event's neighbours, time gap and deal count."""
    return ordering.order_globally(read_events(spark, data_dir))


def street_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the events that start and end each street within a hand."""
    events = stage_hand_events(read_events(spark, data_dir)).select(
        "hand_id", "phase", *HAND_ORDER
    )
    return ordering.mark_street_boundaries(materialize(events))


def timestamp_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hand events whose order is ambiguous because they share a millisecond timestamp."""
    return ordering.find_timestamp_collisions(read_events(spark, data_dir))


def event_sequence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing, duplicate and out-of-order events in each log."""
    return ordering.audit_sequence(read_events(spark, data_dir))


def latest_hand_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest result event per hand, with delivery and capture counts."""
    return delivery.get_latest_results(read_events(spark, data_dir))


def late_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data freshness and late and out-of-order events per capture."""
    return delivery.report_lateness(read_events(spark, data_dir))


def capture_clock_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure clock skew between captures that logged the same hands."""
    return delivery.measure_clock_skew(read_events(spark, data_dir))


def complete_boards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each hand's full board, including the runout after an all-in."""
    return recovery.rebuild_boards(stage_hand_events(read_events(spark, data_dir)))


def capture_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each log into games using its session events, and summarise each game."""
    return recovery.summarise_games(read_events(spark, data_dir))


def own_starting_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each hero (the recording player) and compute their starting hand range."""
    events = stage_hand_events(read_events(spark, data_dir)).select(
        "event_id",
        "capture_id",
        "hand_sequence",
        "api_type_id",
        "action_type",
        "seat_index",
        "seat_user_ids",
        "hole_cards",
        "results",
    )
    return recovery.compute_hero_ranges(materialize(events))
