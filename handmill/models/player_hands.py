"""The intermediate table at player-hand grain, and its component transformations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from handmill.functions.actions import (
    AGGRESSIVE,
    BET_OR_RAISE,
    CALL,
    FLOP,
    FOLD,
    PREFLOP,
)
from handmill.functions.cards import StartingHand, cards_text
from handmill.functions.columns import any_flag, flag, named_exprs, only_if
from handmill.functions.seats import position_name
from handmill.operators.ordered_scan import OrderedScan, group_max, lag
from handmill.sources.inputs import deduplicate_hands, deduplicate_results

# Two sort orders for a hand's actions. The table is defined by the first, which
# interleaves the streets because action_order restarts on each.
BY_ACTION_ORDER = ("action_order", "event_timestamp", "has_no_phase", "phase")
BY_TIME = ("event_timestamp", "has_no_phase", "phase", "action_order")

STYLE_FLAGS = ("is_vpip", "is_pfr", "is_3bet", "cbet_flop")


def aggregate_player_actions(
    actions: DataFrame, order_by: Sequence[str] = BY_ACTION_ORDER, **extra_aggs: str
) -> DataFrame:
    """Return one row per hand and non-null player: flags, stacks, investment and `extra_aggs`.

    The flags count bets and raises but not all-ins. A three-bet is a preflop raise immediately
    after a raise; `fold_to_cbet` is a fold immediately after a bet or raise by a preflop raiser.
    """
    is_preflop_raise = flag(f"player_id IS NOT NULL AND {PREFLOP} AND {BET_OR_RAISE}")
    with_sort_keys = actions.selectExpr("*", "phase IS NULL AS has_no_phase")
    action_scan = (
        OrderedScan.over(with_sort_keys, ["hand_id"], order_by)
        .add(within=["player_id"], is_raiser=group_max(is_preflop_raise))
        .add(
            after_raise=lag("action_name = 'RAISE'"),
            after_raisers_bet=lag(f"is_raiser = 1 AND {BET_OR_RAISE}"),
        )
        .where("player_id IS NOT NULL")
    )
    return action_scan.rows.groupBy("hand_id", "player_id").agg(
        *named_exprs(
            is_vpip=any_flag(f"{PREFLOP} AND ({BET_OR_RAISE} OR {CALL})"),
            is_pfr="max(is_raiser)",
            is_3bet=any_flag(f"{PREFLOP} AND action_name = 'RAISE' AND after_raise"),
            cbet_flop=any_flag(f"is_raiser = 1 AND {FLOP} AND {BET_OR_RAISE}"),
            fold_to_cbet=any_flag(f"{FOLD} AND after_raisers_bet"),
            starting_stack="min(player_chip)",
            final_stack="max(player_chip)",
            total_invested="sum(bet_chip)",
            pressure_index="avg(bet_chip)",
            aggression_factor=f"count_if({AGGRESSIVE}) / greatest(count_if({CALL}), 1)",
            **extra_aggs,
        )
    )


def _hole_card_columns() -> dict[str, str]:
    starting_hand = StartingHand("hole_cards")
    return {
        "hole_cards_str": cards_text("hole_cards"),
        "hand_str": starting_hand.notation,
        "hand_type": starting_hand.hand_type,
        "hand_category": starting_hand.category,
    }


def classify_hole_cards(results: DataFrame) -> DataFrame:
    """Format each result's shown cards and derive the starting hand notation, type and category."""
    return deduplicate_results(results).select(
        "hand_id", "player_id", *named_exprs(**_hole_card_columns())
    )


def assign_positions(hands: DataFrame, actions: DataFrame) -> DataFrame:
    """Return the table position of every player and seat with an action in one of `hands`."""
    seats = actions.select("hand_id", "player_id", "seat_index").distinct()
    joined = seats.join(deduplicate_hands(hands), "hand_id")
    position = named_exprs(position=position_name("seat_index"))
    return joined.select(*seats.columns, *position)


def describe_player_hands(
    hands: DataFrame,
    actions: DataFrame,
    results: DataFrame,
    order_by: Sequence[str] = BY_ACTION_ORDER,
) -> DataFrame:
    """Return position, cards, stacks, flags and outcome for each player who acted and has a result.

    A player seen in two seats has a row for each. `net_profit` is the gross reward, and the stacks
    are the minimum and maximum after the player's actions; see `handmill.analytics.money` for
    winnings net of stakes and for true stack sizes.

    The actions are read once, and `hand_id` is the only join key for all three inputs.
    """
    outcomes = results.groupBy("hand_id").agg(
        *named_exprs(
            outcomes="collect_set(struct(player_id, hole_cards, hand_ranking, reward_chip))"
        )
    )
    player_outcome = (
        "slice(filter(outcomes, outcome -> outcome.player_id = player_id), 1, 1)"
    )
    enriched = (
        aggregate_player_actions(
            actions, order_by, seats="collect_set(struct(seat_index))"
        )
        .join(deduplicate_hands(hands), "hand_id")
        .join(outcomes, "hand_id")
        .selectExpr(
            "*",
            f"inline({player_outcome}) AS (owner, hole_cards, hand_ranking, reward_chip)",
        )
        .selectExpr("*", "inline(seats)")
    )
    return enriched.select(
        "hand_id",
        "player_id",
        "seat_index",
        *named_exprs(position=position_name("seat_index")),
        "hole_cards",
        *named_exprs(**_hole_card_columns()),
        "hand_ranking",
        "starting_stack",
        "final_stack",
        "total_invested",
        *named_exprs(
            m_ratio=only_if("bb > 0", "starting_stack / bb"),
            effective_stack="starting_stack",
        ),
        *STYLE_FLAGS,
        "fold_to_cbet",
        *named_exprs(
            went_to_showdown=flag("reward_chip IS NOT NULL"),
            won_at_showdown=flag("reward_chip > 0"),
            net_profit="coalesce(reward_chip, 0)",
        ),
        "aggression_factor",
        "pressure_index",
    )
