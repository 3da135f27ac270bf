"""Event ordering: global order, street boundaries, timestamp collisions and protocol violations."""

from pyspark.sql import DataFrame

from handmill import codes
from handmill.functions.columns import flag, named_exprs, only_if, struct_of
from handmill.functions.times import second_boundaries_between
from handmill.models.segments import IS_DEAL, LOG_ORDER, filter_hand_events, scan_logs
from handmill.models.staging import scan_hands
from handmill.operators.ordered_scan import (
    Frame,
    OrderedScan,
    lead,
    position,
    lag,
    running_sum,
)
from handmill.sources.schema import PAYLOAD_COLUMNS
from handmill.storage.scratch import materialize


def order_globally(events: DataFrame) -> DataFrame:
    """Return each hand event's position, lag/lead values, gap and deal count over all captures."""
    global_scan = OrderedScan.over(filter_hand_events(events), [], LOG_ORDER).add(
        log_position=position(),
        prev_event_type=lag("api_type_id"),
        next_event_type=lead("api_type_id"),
        prev_hand_id=lag("hand_id"),
        previous_ms=lag("timestamp_ms"),
        hand_group=running_sum(flag(IS_DEAL), Frame.THROUGH_TIES),
    )
    return global_scan.rows.selectExpr(
        "event_id",
        "log_position",
        "prev_event_type",
        "next_event_type",
        "prev_hand_id",
        f"{second_boundaries_between('previous_ms', 'timestamp_ms')} AS seconds_from_prev_event",
        "hand_group",
    )


def mark_street_boundaries(staged_events: DataFrame) -> DataFrame:
    """Flag the first and last event of each run of one phase in a hand, and number the runs."""
    phase_runs = (
        scan_hands(staged_events, "phase IS NOT NULL")
        .add(phase_before=lag("phase"), phase_after=lead("phase"))
        .derive(
            is_phase_start=flag("phase IS DISTINCT FROM phase_before"),
            is_phase_end=flag("phase IS DISTINCT FROM phase_after"),
        )
        .add(run_number=running_sum("is_phase_start"))
    )
    return phase_runs.rows.select(
        "event_id", "hand_id", "phase", "is_phase_start", "is_phase_end", "run_number"
    )


def find_timestamp_collisions(events: DataFrame) -> DataFrame:
    """Return one row per capture and millisecond that has more than one hand event.

    `distinct_events` is 1 when the events are re-sent duplicates; `rejoined_rows` is the row count
    a self-join on the timestamp would produce. Collisions are detected on the two key columns
    first, so only the few colliding rows are shuffled with their payloads.
    """
    key_cols = ["capture_id", "timestamp_ms"]
    hand_events = filter_hand_events(events)
    duplicate_keys = materialize(
        hand_events.groupBy(*key_cols)
        .agg(*named_exprs(events="count(*)"))
        .where("events > 1")
    )
    colliding_events = hand_events.join(duplicate_keys, key_cols, "left_semi")
    counts = colliding_events.groupBy(*key_cols).agg(
        *named_exprs(
            events="count(*)",
            distinct_events=f"count(DISTINCT {struct_of(PAYLOAD_COLUMNS)})",
        )
    )
    event_types = OrderedScan.over(colliding_events, key_cols, ["event_id"]).listed(
        "api_type_id", "api_type_ids"
    )
    return counts.join(event_types, key_cols).selectExpr(
        "*", "events * events AS rejoined_rows"
    )


def audit_sequence(events: DataFrame) -> DataFrame:
    """Return events whose type or seat differs from what the previous event implies.

    A deal is expected at the start of a log and after a result. Any other event specifies the next
    seat to act, or signals the end of the street or hand.
    """
    has_next_seat = f"announced BETWEEN 0 AND {codes.SEATS - 1}"
    expected_type = f"""bigint(
        CASE WHEN prev_event_id IS NULL OR previous_type = {codes.RESULT} THEN {codes.DEAL}
             WHEN {has_next_seat} THEN {codes.ACTION}
             WHEN announced = {codes.STREET_OVER} THEN {codes.STREET_CARDS}
             WHEN announced = {codes.HAND_OVER} THEN {codes.RESULT}
        END)"""
    problem = """
        CASE WHEN api_type_id <> expected_type THEN 'wrong_type'
             WHEN expected_seat IS NOT NULL AND NOT seat_index <=> expected_seat THEN 'wrong_seat'
        END"""
    audited = (
        scan_logs(events)
        .add(
            prev_event_id=lag("event_id"),
            previous_type=lag("api_type_id"),
            announced=lag("next_action_seat"),
        )
        .derive(expected_type=expected_type)
        .derive(expected_seat=only_if(f"expected_type = {codes.ACTION}", "announced"))
        .derive(problem=problem)
    )
    return audited.rows.where("problem IS NOT NULL").select(
        "event_id",
        "capture_id",
        "prev_event_id",
        "api_type_id",
        "expected_type",
        "expected_seat",
        "problem",
    )
