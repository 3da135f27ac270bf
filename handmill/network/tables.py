"""Reconstruct poker tables by linking consecutive hands, since the log has no table IDs."""

from pyspark.sql import DataFrame

from handmill.codes import EMPTY_SEAT
from handmill.functions.columns import only_if
from handmill.functions.times import epoch_us
from handmill.network.meetings import explode_seat_pairs
from handmill.operators.components import label_components
from handmill.operators.ordered_scan import (
    Frame,
    OrderedScan,
    group_min,
    group_sum,
    position,
    running_max,
    running_min,
)
from handmill.sources.inputs import deduplicate_hands
from handmill.storage.scratch import materialize

MAX_BREAK_SECONDS = 60


def reconstruct_tables(
    hands: DataFrame, max_break_seconds: int = MAX_BREAK_SECONDS
) -> DataFrame:
    """Assign each hand a table ID (the table's minimum hand_id) and a sequence number within it.

    Two hands are linked if one starts within `max_break_seconds` of the other's end and two
    players keep their seats. Each connected component of linked hands is one table.
    """
    occupied_seats = f"""filter(
        transform(seat_user_ids, (player, seat) -> named_struct('player', player, 'seat', seat)),
        taken -> taken.player <> {EMPTY_SEAT})"""
    hand_intervals = materialize(
        deduplicate_hands(hands).selectExpr(
            "hand_id",
            f"{epoch_us('start_timestamp')} AS start_us",
            f"{epoch_us('end_timestamp')} AS end_us",
            f"{occupied_seats} AS seats",
        )
    )
    components = label_components(
        _build_hand_edges(hand_intervals, max_break_seconds * 1_000_000)
    )
    labelled_hands = hand_intervals.join(
        components.withColumnRenamed("node", "hand_id"), "hand_id", "left"
    ).selectExpr("hand_id", "start_us", "coalesce(component, hand_id) AS chain")
    tables = OrderedScan.over(
        materialize(labelled_hands), ["chain"], ["start_us", "hand_id"]
    ).add(
        table_id=group_min("hand_id"),
        hand_number=position(),
        table_hands=group_sum("1"),
    )
    return tables.rows.select("hand_id", "table_id", "hand_number", "table_hands")


def _build_hand_edges(hands: DataFrame, max_break_us: int) -> DataFrame:
    """Build a sparse edge list that preserves connectivity, with at most one edge per start or end.

    Hand starts and ends are ordered by time for each pair of seated players. A start links to the
    latest preceding end. An end links to the previous end if the next start is within
    `max_break_us` of both. This connects all ends in range of a start without a pairwise join.
    """
    pair_key = ["a_player", "b_player", "a_seat", "b_seat"]
    boundary_events = explode_seat_pairs(hands, "seats").selectExpr(
        *(f"{column.replace('_', '.')} AS {column}" for column in pair_key),
        "hand_id",
        "stack(2, end_us, false, start_us, true) AS (at_us, is_start)",
    )
    timeline = OrderedScan.over(
        boundary_events.where("at_us IS NOT NULL"),
        pair_key,
        ["at_us", "is_start", "hand_id"],
    ).add(
        last_end=running_max(
            only_if("NOT is_start", "struct(at_us, hand_id)"), Frame.BEFORE_ROW
        ),
        next_start_us=running_min(only_if("is_start", "at_us"), Frame.FROM_ROW),
    )
    linked_events = timeline.rows.where(
        f"next_start_us - last_end.at_us <= {max_break_us}"
    )
    return linked_events.selectExpr("last_end.hand_id AS a", "hand_id AS b")
