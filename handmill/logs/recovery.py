"""Recover log data that the staged tables omit: run-outs, games and hero hole cards."""

from pyspark.sql import DataFrame

from handmill import codes
from handmill.functions.cards import StartingHand, cards_text
from handmill.functions.columns import any_flag, is_in, named_exprs, only_if
from handmill.functions.seats import seat_of
from handmill.models.segments import IS_ACTION, IS_DEAL, IS_RESULT
from handmill.models.staging import DEALT_CARDS, board_card_exprs, game_type
from handmill.operators.ordered_scan import OrderedScan, running_sum
from handmill.operators.ranking import first_per_group
from handmill.operators.salting import salted_join
from handmill.storage.scratch import materialize

_SEGMENT_KEY = ["capture_id", "hand_sequence"]


def rebuild_boards(staged_events: DataFrame) -> DataFrame:
    """Return each hand's full board: the dealt street cards followed by any run-out cards."""
    return (
        staged_events.where(f"hand_id IS NOT NULL AND NOT {IS_ACTION}")
        .groupBy("hand_id")
        .agg(
            *named_exprs(
                **{
                    name: f"max({cards_expr})"
                    for name, cards_expr in board_card_exprs().items()
                }
            )
        )
        .select(
            "hand_id",
            *named_exprs(dealt=DEALT_CARDS, rest="coalesce(run_out.cards, array())"),
        )
        .select(
            "hand_id",
            *named_exprs(
                dealt_cards="array_size(dealt)",
                run_out_cards="array_size(rest)",
                board="dealt || rest",
                board_text=f"array_join({cards_text('dealt || rest')}, ' ')",
            ),
        )
    )


def summarise_games(events: DataFrame) -> DataFrame:
    """Return one row per game, which runs from one session start of a capture to the next.

    Events are deduplicated by type and millisecond, so re-sent events don't affect the counts.
    """
    event_type_codes = {
        "opens": codes.SESSION_START,
        "closes": codes.SESSION_RESULT,
        "deals": codes.DEAL,
        "blind_raises": codes.BLIND_RAISE,
        "joins": codes.PLAYER_JOIN,
    }
    flags_by_timestamp = (
        events.where(
            f"{is_in('api_type_id', event_type_codes.values())} AND timestamp_ms IS NOT NULL"
        )
        .groupBy("capture_id", "timestamp_ms")
        .agg(
            *named_exprs(
                **{
                    name: any_flag(f"api_type_id = {code}")
                    for name, code in event_type_codes.items()
                },
                bb=f"max({only_if(IS_DEAL, 'bb')})",
                fixed=any_flag(
                    f"{IS_DEAL} AND next_blind_unix_seconds = {codes.FIXED_BLINDS}"
                ),
            )
        )
    )
    games = (
        OrderedScan.over(
            materialize(flags_by_timestamp), ["capture_id"], ["timestamp_ms"]
        )
        .add(game_number=running_sum("opens"))
        .where("game_number > 0")
    )
    return games.rows.groupBy("capture_id", "game_number").agg(
        *named_exprs(
            start_ms="min(timestamp_ms)",
            end_ms=f"min({only_if('closes = 1', 'timestamp_ms')})",
            deals="sum(deals)",
            blind_raises="sum(blind_raises)",
            joins="sum(joins)",
            max_bb="max(bb)",
            game_type=only_if("sum(deals) > 0", game_type("max(fixed) = 1")),
        )
    )


def compute_hero_ranges(staged_events: DataFrame) -> DataFrame:
    """Count how often each capture's recording player was dealt and played each starting hand.

    A deal contains the recording player's (hero's) cards but not their id. The hero is inferred as
    the player whose results most often match those cards. `staged_events` is read three times.
    """
    first_deals = first_per_group(
        staged_events.where(IS_DEAL), _SEGMENT_KEY, ["event_id"]
    )
    starting_hand = StartingHand("hole_cards")
    deals = materialize(
        first_deals.where(
            f"array_size(hole_cards) = 2 AND {starting_hand.is_known}"
        ).select(*_SEGMENT_KEY, "hole_cards", "seat_user_ids")
    )
    hero_deals = (
        salted_join(
            deals,
            _infer_recording_players(staged_events, deals),
            ["capture_id"],
            ["hand_sequence"],
        )
        .selectExpr("*", f"{seat_of('seat_user_ids', 'player_id')} AS seat_index")
        .where("seat_index >= 0")
    )
    payments_by_seat = (
        staged_events.where(
            f"{IS_ACTION} AND {is_in('action_type', codes.PAYING_ACTION_TYPES)}"
        )
        .groupBy(*_SEGMENT_KEY, "seat_index")
        .agg(*named_exprs(payments="count(*)"))
    )
    return (
        hero_deals.join(payments_by_seat, [*_SEGMENT_KEY, "seat_index"], "left")
        .groupBy(
            "capture_id", *named_exprs(hand_str=starting_hand.notation), "player_id"
        )
        .agg(*named_exprs(dealt="count(*)", played="count(payments)"))
    )


def _infer_recording_players(staged_events: DataFrame, deals: DataFrame) -> DataFrame:
    shown_cards = (
        staged_events.where(IS_RESULT)
        .selectExpr(*_SEGMENT_KEY, "explode(results) AS entry")
        .selectExpr(*_SEGMENT_KEY, "entry.user_id AS player_id", "entry.hole_cards")
        .where("player_id IS NOT NULL AND array_size(hole_cards) = 2")
        .distinct()
    )
    matched_cards = shown_cards.join(deals, [*_SEGMENT_KEY, "hole_cards"])
    match_counts = matched_cards.groupBy("capture_id", "player_id").count()
    return first_per_group(
        match_counts, ["capture_id"], ["count DESC", "player_id"]
    ).drop("count")
