"""The warehouse's 190 data quality checks, grouped by table."""

from handmill import codes
from handmill.functions.cards import HAND_CATEGORIES, HAND_TYPES
from handmill.functions.columns import is_in
from handmill.functions.seats import POSITIONS
from handmill.models.mart import MIN_HANDS
from handmill.models.player_hands import STYLE_FLAGS
from handmill.models.segments import IS_ACTION, IS_DEAL, IS_RESULT
from handmill.quality.checks import (
    Check,
    RowCheck,
    accepted_range,
    accepted_values,
    expression_is_true,
    not_null,
    positive_value,
    positive_value_or_zero,
    relationships,
    unique,
    unique_combination,
)

_PHASES = range(len(codes.STREET_NAMES))
_SEATS = range(codes.SEATS)
_DEALER_SEATS = ("button_seat", "sb_seat", "bb_seat")

# An unnamed event type that also carries the next seat to act.
_UNNAMED_TURN_EVENT = 302


def _event_type_filter(*event_types: int) -> str:
    return is_in("api_type_id", event_types)


SOURCE_CHECKS: list[RowCheck] = [
    *not_null("timestamp_ms", "event_timestamp", "api_type_id"),
    *not_null("hand_id", "results", where=IS_RESULT),
    *not_null("next_blind_unix_seconds", "seat_user_ids", where=IS_DEAL),
    *not_null(
        "community_cards", where=_event_type_filter(codes.STREET_CARDS, codes.RESULT)
    ),
    *accepted_values(
        "phase",
        values=_PHASES,
        where=_event_type_filter(codes.DEAL, codes.ACTION, codes.STREET_CARDS),
    ),
    *accepted_values(
        "action_type", values=range(len(codes.ACTION_NAMES)), where=IS_ACTION
    ),
    *accepted_values("seat_index", values=_SEATS, where=IS_ACTION),
    *accepted_values(
        "next_action_seat",
        values=[codes.HAND_OVER, codes.STREET_OVER, *_SEATS],
        where=_event_type_filter(_UNNAMED_TURN_EVENT, codes.ACTION),
    ),
    *accepted_values(*_DEALER_SEATS, values=_SEATS, where=IS_DEAL),
    *positive_value_or_zero("pot", where=IS_ACTION),
    *positive_value_or_zero(
        "chip",
        where=f"{IS_ACTION} AND action_type <> {codes.ACTION_NAMES.index('FOLD')}",
    ),
    *positive_value_or_zero(
        "bet_chip",
        where=f"{IS_ACTION} AND {is_in('action_type', codes.PAYING_ACTION_TYPES)}",
    ),
    *positive_value_or_zero("sb", "bb", "ante", "current_blind_lv", where=IS_DEAL),
]

_STREET_COUNT_COLUMNS = (
    "total_actions",
    "aggressive_actions",
    "fold_actions",
    "total_bets",
)

_MART_RATIO_COLUMNS = (
    "vpip_ratio",
    "pfr_ratio",
    "threebet_ratio",
    "flopcb_ratio",
    "aggression_frequency",
    "went_to_showdown_ratio",
    "won_when_saw_flop_ratio",
    "won_at_showdown_ratio",
    "flop_seen_ratio",
    "turn_seen_ratio",
    "river_seen_ratio",
)

SUITES: dict[str, list[Check]] = {
    "raw_events": SOURCE_CHECKS,
    "stg_hand_events": [
        *not_null("event_timestamp", "hand_sequence", "api_type_id"),
        *positive_value_or_zero("hand_sequence", "pot"),
        *accepted_values("phase", values=_PHASES),
        *accepted_values("api_type_id", values=codes.HAND_EVENT_TYPES),
    ],
    "stg_hands": [
        *unique("hand_id"),
        *not_null("hand_id", "game_type", *_DEALER_SEATS, "sb", "bb", "ante"),
        *accepted_values("game_type", values=[codes.RING_GAME, codes.TOURNAMENT]),
        *accepted_range(*_DEALER_SEATS, low=0, high=codes.SEATS - 1),
        *expression_is_true(bb="bb >= 2 * sb"),
    ],
    "stg_player_actions": [
        *not_null("hand_id", "event_timestamp", "phase", "action_order", "player_id"),
        *not_null("action_name", "bet_chip", "pot", "player_chip", "seat_index"),
        *accepted_values("phase", values=_PHASES),
        *accepted_values("seat_index", values=_SEATS),
        *accepted_values("action_name", values=codes.ACTION_NAMES),
        *positive_value("action_order", "pot"),
        *positive_value_or_zero("bet_chip", "player_chip"),
    ],
    "stg_hand_results": [
        *not_null("hand_id", "player_id", "hole_cards", "reward_chip"),
        *accepted_range("rank_type", low=0, high=12),
        *expression_is_true(hole_cards_str="array_size(hole_cards_str) <= 2"),
    ],
    "int_hand_streets": [
        *not_null(
            "hand_id", "phase_name", "starting_pot", "ending_pot", "active_players"
        ),
        *not_null(*_STREET_COUNT_COLUMNS, "aggression_frequency"),
        *relationships("hand_id", to="stg_hands"),
        *accepted_values("phase_name", values=codes.STREET_NAMES),
        *positive_value_or_zero("starting_pot", "ending_pot", *_STREET_COUNT_COLUMNS),
        *expression_is_true(
            ending_pot="ending_pot >= starting_pot",
            active_players=f"active_players BETWEEN 0 AND {codes.SEATS}",
            aggressive_actions="aggressive_actions <= total_actions",
            fold_actions="fold_actions <= total_actions",
            aggression_frequency="aggression_frequency BETWEEN 0 AND 1",
        ),
    ],
    "int_player_actions": [
        *not_null("hand_id", "player_id", "phase_name", *STYLE_FLAGS),
        *not_null("aggressive_actions", "passive_actions"),
        *accepted_values("phase_name", values=codes.STREET_NAMES),
    ],
    "int_player_hands": [
        *unique_combination("hand_id", "player_id"),
        *not_null("hand_id", "player_id", "seat_index", "position", "hand_ranking"),
        *not_null("effective_stack", "final_stack", "net_profit", "m_ratio"),
        *not_null(*STYLE_FLAGS, "fold_to_cbet", "went_to_showdown", "won_at_showdown"),
        *not_null("aggression_factor", "pressure_index"),
        *relationships("hand_id", to="int_hands"),
        *relationships("seat_index", to="stg_hands", field="button_seat"),
        *accepted_values("position", values=POSITIONS),
        *accepted_values("hand_type", values=HAND_TYPES),
        *accepted_values("hand_category", values=HAND_CATEGORIES),
        *accepted_values("hand_ranking", values=[-1, 1, 2, 3, 4, 5, 6]),
        *expression_is_true(
            won_at_showdown="won_at_showdown = 0 OR went_to_showdown = 1"
        ),
    ],
    "int_hands": [
        *unique("hand_id"),
        *not_null(
            "hand_id", "start_timestamp", "game_type", *_DEALER_SEATS, "bb", "final_pot"
        ),
        *not_null(
            "active_players", "vpip_players", "pfr_players", "players_at_showdown"
        ),
        *not_null("winners_at_showdown", "winners_count", "last_phase", "total_phases"),
        *not_null("betting_phases", "total_profit", "winning_hand_strength"),
        *relationships("game_type", *_DEALER_SEATS, to="stg_hands"),
        *expression_is_true(
            active_players=f"active_players BETWEEN 1 AND {codes.SEATS}",
            vpip_players="vpip_players BETWEEN 0 AND active_players",
            pfr_players="pfr_players BETWEEN 0 AND vpip_players",
            players_at_showdown="players_at_showdown BETWEEN 0 AND active_players",
            winners_at_showdown="winners_at_showdown BETWEEN 0 AND players_at_showdown",
            winners_count="winners_count BETWEEN 1 AND active_players",
            last_phase="last_phase BETWEEN 0 AND 3",
            total_phases="total_phases BETWEEN 1 AND 4",
            betting_phases="betting_phases BETWEEN 0 AND total_phases",
        ),
    ],
    "mart_player_stats": [
        *unique("player_id"),
        *not_null(
            "player_id", "total_hands", "aggression_factor", *_MART_RATIO_COLUMNS
        ),
        *not_null("total_profit", "total_invested", "avg_profit_per_hand", "roi"),
        *expression_is_true(
            total_hands=f"total_hands >= {MIN_HANDS}",
            aggression_factor="aggression_factor >= 0",
            **{column: f"{column} BETWEEN 0 AND 1" for column in _MART_RATIO_COLUMNS},
        ),
    ],
}
