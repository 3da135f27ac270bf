"""Column descriptions for the nine warehouse tables."""

from handmill.models.mart import RATIO_DEFINITIONS

_COMMON_DESCRIPTIONS = {
    "event_id": "The loaded event; a re-sent event has a new id.",
    "capture_id": "The recording client, which has its own clock.",
    "event_timestamp": "When the client logged the event, in UTC.",
    "api_type_id": "The event's type: 303 deal, 304 action, 305 street cards, 306 result.",
    "api_type": "The name of the event's type.",
    "hand_sequence": "The hand's place among those of its capture, from 1.",
    "is_hand_start": "1 on a deal that opens a hand.",
    "is_hand_end": "1 on a result.",
    "hand_id": "The hand, as its result event names it.",
    "has_invalid_interval": "Always 0, since hands with too long a pause are dropped.",
    "max_action_interval": "The hand's longest pause before an action, in clock seconds.",
    "phase": "The street: 0 preflop, 1 flop, 2 turn, 3 river.",
    "phase_name": "PREFLOP, FLOP, TURN or RIVER.",
    "action_type": "The action: 0 check, 1 bet, 2 fold, 3 call, 4 raise, 5 all-in.",
    "action_name": "CHECK, BET, FOLD, CALL, RAISE or ALL_IN.",
    "action_order": "The action's place on its street, from 1.",
    "bet_chip": "The chips that the action adds.",
    "pot": "All chips put in so far, blinds and antes too; 0 if unknown.",
    "chip": "The player's chips after the action.",
    "player_chip": "The player's chips after the action.",
    "seat_user_ids": "The player at each of the seats 0 to 5; -1 at an empty one.",
    "seat_index": "The seat of the acting player.",
    "next_action_seat": "The seat to act next; -1 if the street is over, -2 if the hand is.",
    "button_seat": "The dealer's seat.",
    "sb_seat": "The seat that posts the small blind.",
    "bb_seat": "The seat that posts the big blind.",
    "sb": "The small blind, in chips.",
    "bb": "The big blind, in chips.",
    "ante": "The chips that every player posts before the deal.",
    "current_blind_lv": "The level of the blinds.",
    "next_blind_unix_seconds": "When the blinds rise next; -1 in a ring game.",
    "hole_cards": "The cards that the player showed, as numbers; -1 is a hidden card.",
    "hole_cards_str": "The shown cards spelled like 'As'.",
    "community_cards": "The board in dealing order, as card numbers; null without one.",
    "community_cards_str": "The board spelled like 'As'.",
    "results": "On a result, each player's cards, rank and reward.",
    "start_timestamp": "When the hand was dealt, in UTC.",
    "end_timestamp": "When the hand's latest result was logged, in UTC.",
    "game_type": "RING_GAME if the blinds are fixed, else TOURNAMENT.",
    "player_id": "The player.",
    "rank_type": "0 royal flush to 9 high card; 10 uncalled, 11 not shown, 12 shown after folding.",
    "hand_ranking": "The place at the showdown, 1 being best; -1 after a fold.",
    "ranking": "The place in the tournament on leaving it, else -1.",
    "reward_chip": "The chips taken from the pot, unmatched own bets too.",
    "starting_pot": "The least pot among the street's events.",
    "ending_pot": "The greatest pot among the street's events.",
    "total_actions": "The actions on the street, re-sent ones too.",
    "aggressive_actions": "The player's bets, raises and all-ins on the street.",
    "passive_actions": "The player's calls on the street.",
    "fold_actions": "The folds on the street.",
    "total_bets": "The chips that the street's actions added.",
    "position": "BTN, SB, BB, UTG, HJ or CO, by the distance from the button with empty seats.",
    "hand_str": "The starting hand, written like 'AA', 'AKs' or 'T9o'.",
    "hand_type": "POCKET_PAIR, SUITED_CONNECTOR, SUITED, CONNECTOR or OFFSUIT.",
    "hand_category": "A premium, medium or small pair, or two such cards.",
    "starting_stack": "The player's least chips after any of their actions.",
    "final_stack": "The player's greatest chips after any of their actions.",
    "effective_stack": "The same as starting_stack.",
    "m_ratio": "starting_stack in big blinds.",
    "fold_to_cbet": "1 if the player folded straight after a bet or raise by a preflop raiser.",
    "went_to_showdown": "1 if the player's result has a reward, even one of 0.",
    "won_at_showdown": "1 if the player's reward is above 0.",
    "net_profit": "The player's gross reward; what they put in isn't taken off.",
    "pressure_index": "The mean chips that the player's actions added.",
    "final_pot": "The sum of the hand's rewards.",
    "vpip_players": "The players who called, bet or raised before the flop.",
    "pfr_players": "The players who bet or raised before the flop.",
    "players_at_showdown": "The players with a result.",
    "winners_at_showdown": "The players with a reward above 0.",
    "winners_count": "The same as winners_at_showdown.",
    "last_phase": "The last street with an action.",
    "total_phases": "The streets with an action.",
    "betting_phases": "The streets with a bet or a raise.",
    "winning_hand_strength": "The greatest hand_ranking, which is the worst place at the showdown.",
}

_DESCRIPTIONS_BY_TABLE = {
    "stg_hand_events": {
        "phase": "The street as logged; the action that ends a hand always says 3.",
        "hole_cards": "On a deal, the recording player's cards.",
        "community_cards": "A street's new cards, or on a result those run out after an all-in.",
    },
    "int_hand_streets": {
        "active_players": "The players who acted on the street.",
        "aggressive_actions": "The bets and raises on the street, without all-ins.",
        "aggression_frequency": "aggressive_actions as a share of total_actions.",
    },
    "int_player_actions": {
        "is_vpip": "1 on the preflop row if the player called, bet, raised or went all-in.",
        "is_pfr": "1 on the preflop row if the player bet, raised or went all-in.",
        "is_3bet": "1 on the preflop row after a raise or all-in that wasn't the first action.",
        "cbet_flop": "1 on the flop row for aggression after an aggressive last preflop action.",
    },
    "int_player_hands": {
        "is_vpip": "1 if the player called, bet or raised before the flop.",
        "is_pfr": "1 if the player bet or raised before the flop.",
        "is_3bet": "1 if the player raised before the flop straight after a raise.",
        "cbet_flop": "1 if the player bet or raised both before and on the flop.",
        "total_invested": "The chips that the player's actions added, without blinds and antes.",
        "aggression_factor": "Bets, raises and all-ins per call, or their number without a call.",
    },
    "int_hands": {
        "active_players": "The players who took part, by their actions or else by the results.",
        "total_profit": "The sum of the hand's rewards; 0 if its results have none.",
    },
    "mart_player_stats": {
        "total_hands": "The hands in which the player acted.",
        "vpip_hands": "The hands with a preflop call, bet, raise or all-in.",
        "pfr_hands": "The hands with a preflop bet, raise or all-in.",
        "threebet_hands": "The hands with a preflop raise or all-in that wasn't the first action.",
        "flopcb_hands": "The hands with flop aggression after an aggressive last preflop action.",
        "total_profit": "Gross rewards in tournaments, counted once per street acted on.",
        "total_invested": "Chips bet in tournaments, counted once per street acted on.",
    },
}

# Numerators and denominators of the mart's ratios. A counted hand is an unmucked tournament hand.
_RATIO_TERM_DESCRIPTIONS = {
    "total_hands": "all hands",
    "vpip_hands": "the hands entered by choice",
    "pfr_hands": "the hands raised before the flop",
    "threebet_hands": "the hands with a three-bet",
    "flopcb_hands": "the hands with a continuation bet",
    "aggressive": "the bets, raises and all-ins in counted hands",
    "passive": "the calls in counted hands",
    "(aggressive+passive)": "these and the calls together",
    "showdown_hands": "the counted hands with a reward, even of 0",
    "won_hands": "the counted hands won",
    "total_profit": "total_profit",
    "total_invested": "total_invested",
    "result_rows": "the streets acted on in tournament hands with a result",
    **{
        term: description
        for street in ("flop", "turn", "river")
        for term, description in [
            (f"saw_{street}", f"the counted hands with an action on the {street}"),
            (f"won_{street}", f"the counted hands won after acting on the {street}"),
        ]
    },
}


def get_column_description(table: str, column: str) -> str:
    """Return the column's description, raising `KeyError` if it has none."""
    if table == "mart_player_stats" and column in RATIO_DEFINITIONS:
        _, numerator, denominator = RATIO_DEFINITIONS[column]
        description = f"The quotient of {_RATIO_TERM_DESCRIPTIONS[numerator]} by {_RATIO_TERM_DESCRIPTIONS[denominator]}; 0 without a divisor."
        counted_hands_note = (
            " Counted hands are those of tournaments whose cards weren't mucked."
        )
        return description + counted_hands_note * ("counted" in description)
    return (
        _DESCRIPTIONS_BY_TABLE.get(table, {}).get(column)
        or _COMMON_DESCRIPTIONS[column]
    )
