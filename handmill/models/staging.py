"""Staging layer: transform raw events into labelled events, hands, actions and results."""

from pyspark.sql import DataFrame

from handmill import codes
from handmill.functions.cards import cards_text
from handmill.functions.columns import decode, flag, only_if, struct_of
from handmill.functions.seats import player_at
from handmill.functions.times import from_epoch_ms
from handmill.models.segments import (
    IS_ACTION,
    IS_DEAL,
    IS_RESULT,
    MAX_GAP_SECONDS,
    StartRule,
    segment_logs,
)
from handmill.operators.ordered_scan import (
    OrderedScan,
    group_max,
    group_min,
    position,
    lag,
)
from handmill.operators.ranking import first_per_group
from handmill.storage.scratch import materialize

# Sort key for a hand's events, valid even when multiple captures logged the hand.
HAND_ORDER = ("event_timestamp", "event_id")

# Columns that trace a staged hand or result back to its source event.
LINEAGE_COLUMNS = ("source_event_id", "source_entry")

_TABLE_SETUP_COLUMNS = (
    "button_seat",
    "sb_seat",
    "bb_seat",
    "sb",
    "bb",
    "ante",
    "current_blind_lv",
)


def stage_hand_events(
    events: DataFrame,
    max_gap_seconds: int = MAX_GAP_SECONDS,
    start_rule: StartRule = StartRule.EVERY_DEAL,
) -> DataFrame:
    """Return one row per event of each valid hand, labelled with the hand ID.

    The entire hand is dropped if any action follows a gap longer than `max_gap_seconds`. Events
    before a capture's first deal are also dropped. The hand ID is the first non-null ID among its
    events, or null if the result event is missing. `raw_json` is passed through if present.
    """
    positioned_hand_id = only_if("hand_id IS NOT NULL", "struct(log_position, hand_id)")
    segments = segment_logs(events, start_rule).add(
        within=["hand_sequence"],
        max_action_interval=group_max("action_gap"),
        first_named=group_min(positioned_hand_id),
    )
    valid_events = segments.rows.where(
        f"hand_sequence > 0 AND max_action_interval <= {max_gap_seconds}"
    )
    type_names = {code: codes.EVENT_TYPE_NAMES[code] for code in codes.HAND_EVENT_TYPES}
    return valid_events.selectExpr(
        "event_id",
        "capture_id",
        f"{from_epoch_ms('timestamp_ms')} AS event_timestamp",
        "api_type_id",
        f"{decode('api_type_id', type_names)} AS api_type",
        "hand_sequence",
        "is_hand_start",
        f"{flag(IS_RESULT)} AS is_hand_end",
        "first_named.hand_id",
        "0 AS has_invalid_interval",
        "max_action_interval",
        "phase",
        "action_type",
        "bet_chip",
        "coalesce(pot, 0) AS pot",
        "chip",
        "seat_user_ids",
        "seat_index",
        "next_action_seat",
        *_TABLE_SETUP_COLUMNS,
        "next_blind_unix_seconds",
        "hole_cards",
        "community_cards",
        "results",
        *({"raw_json"} & set(events.columns)),
    )


def select_staging_inputs(
    events: DataFrame, hands: bool = False, actions: bool = False
) -> DataFrame:
    """Select the staged rows and columns needed by `stage_hands`, `stage_player_actions` or both.

    For callers that don't persist the staged events as a table. The result is materialized for reuse.
    """
    staged_events = stage_hand_events(events).where("hand_id IS NOT NULL")
    columns = {"hand_id", *HAND_ORDER, "api_type_id", "phase", "seat_user_ids", "bb"}
    if hands:
        columns |= {
            "is_hand_start",
            "community_cards",
            "next_blind_unix_seconds",
            *_TABLE_SETUP_COLUMNS,
        }
    if actions:
        columns |= {
            "action_type",
            "seat_index",
            "next_action_seat",
            "bet_chip",
            "chip",
            "pot",
        }
    else:
        staged_events = staged_events.where(f"NOT {IS_ACTION}")
    return materialize(staged_events.select(*sorted(columns)))


def scan_hands(staged_events: DataFrame, condition: str) -> OrderedScan:
    """Scan the staged events matching `condition`, grouped by non-null hand ID in time order."""
    filtered_events = staged_events.where(f"hand_id IS NOT NULL AND ({condition})")
    return OrderedScan.over(filtered_events, ["hand_id"], HAND_ORDER)


def board_card_exprs() -> dict[str, str]:
    """Return SQL expressions for the flop, turn, river and run_out cards.

    Each expression's maximum over a hand is a struct with the latest cards in its `cards` field.
    The run-out is the cards a result event adds after an all-in.
    """
    timestamped_cards = struct_of([*HAND_ORDER, "community_cards AS cards"])
    has_street_cards = (
        f"api_type_id = {codes.STREET_CARDS} AND community_cards IS NOT NULL"
    )
    return {
        "flop": only_if(f"{has_street_cards} AND phase = 1", timestamped_cards),
        "turn": only_if(f"{has_street_cards} AND phase = 2", timestamped_cards),
        "river": only_if(f"{has_street_cards} AND phase = 3", timestamped_cards),
        "run_out": only_if(
            f"{IS_RESULT} AND array_size(community_cards) > 0", timestamped_cards
        ),
    }


# Cards from all dealt streets. Requires the per-hand maxima of `board_card_exprs` as columns.
DEALT_CARDS = "flatten(array_compact(array(flop.cards, turn.cards, river.cards)))"


def game_type(is_ring_game: str) -> str:
    """Return SQL for the game type name, defaulting to tournament unless `is_ring_game` is true."""
    return f"if({is_ring_game}, '{codes.RING_GAME}', '{codes.TOURNAMENT}')"


def stage_hands(staged_events: DataFrame) -> DataFrame:
    """Return one row per opening deal, with timestamps, game type, seats, blinds and board.

    The board is built from the dealt streets. It falls back to the result event's cards only when
    no street was dealt, i.e. after a preflop all-in. Duplicate deals produce duplicate hands.
    """
    hands = (
        scan_hands(staged_events, f"NOT {IS_ACTION}")
        .add(
            end_timestamp=group_max(only_if(IS_RESULT, "event_timestamp")),
            **{name: group_max(expr) for name, expr in board_card_exprs().items()},
        )
        .where("is_hand_start = 1")
        .derive(dealt=DEALT_CARDS)
        .derive(board="if(array_size(dealt) > 0, dealt, run_out.cards)")
    )
    return hands.rows.selectExpr(
        "hand_id",
        "event_timestamp AS start_timestamp",
        "end_timestamp",
        f"{game_type(f'next_blind_unix_seconds = {codes.FIXED_BLINDS}')} AS game_type",
        "board AS community_cards",
        f"{cards_text('board')} AS community_cards_str",
        "seat_user_ids",
        *_TABLE_SETUP_COLUMNS,
        "event_id AS source_event_id",
    )


def stage_player_actions(staged_events: DataFrame) -> DataFrame:
    """Return one row per action, with its name, street, order within the street and player.

    The client always reports a hand's final action as a river action, so its street is taken from
    the previous action instead. Seats and big blind come from the first deal.
    """
    deal_expr = only_if(IS_DEAL, struct_of([*HAND_ORDER, "seat_user_ids", "bb"]))
    ends_hand = f"next_action_seat = {codes.HAND_OVER}"
    actions = (
        scan_hands(staged_events, f"{IS_DEAL} OR {IS_ACTION}")
        .add(first_deal=group_min(deal_expr))
        .where(IS_ACTION)
        .derive(player_id=player_at("first_deal.seat_user_ids", "seat_index"))
        .derive(blind="first_deal.bb")
        .add(previous_phase=lag("phase"))
        .derive(street=f"if({ends_hand}, coalesce(previous_phase, 0), phase)")
        .add(within=["street"], action_order=position())
    )
    return actions.rows.selectExpr(
        "hand_id",
        "event_timestamp",
        "street AS phase",
        "action_order",
        "player_id",
        f"{decode('action_type', dict(enumerate(codes.ACTION_NAMES)))} AS action_name",
        "bet_chip",
        "pot",
        "chip AS player_chip",
        "seat_index",
        "blind AS bb",
    )


def stage_hand_results(events: DataFrame) -> DataFrame:
    """Explode result events into one row per entry, including those of invalid hands."""
    entries = events.where(IS_RESULT).selectExpr(
        "event_id", "hand_id", "posexplode(results) AS (source_entry, entry)"
    )
    return entries.selectExpr(
        "hand_id",
        "entry.user_id AS player_id",
        "entry.hole_cards",
        f"{cards_text('entry.hole_cards')} AS hole_cards_str",
        "entry.rank_type",
        "entry.hand_ranking",
        "entry.ranking",
        "entry.reward_chip",
        "event_id AS source_event_id",
        "source_entry",
    )


def deduplicate_staged_hands(staged_hands: DataFrame) -> DataFrame:
    """Deduplicate hands that were dealt or logged more than once, keeping the earliest deal."""
    deduplicated = first_per_group(
        staged_hands, ["hand_id"], ["start_timestamp", "source_event_id"]
    )
    return deduplicated.drop(*LINEAGE_COLUMNS)


def deduplicate_staged_results(staged_results: DataFrame) -> DataFrame:
    """Keep the first loaded result per hand and player, dropping rows where either ID is null."""
    valid_results = staged_results.where(
        "hand_id IS NOT NULL AND player_id IS NOT NULL"
    )
    deduplicated = first_per_group(
        valid_results, ["hand_id", "player_id"], LINEAGE_COLUMNS
    )
    return deduplicated.drop(*LINEAGE_COLUMNS)
