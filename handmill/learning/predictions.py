"""Three classifiers and the functions that build their datasets from staged tables.

To score new hands, build the dataset and pass it to the matching classifier's `score` method.
"""

from pyspark.sql import DataFrame

from handmill.codes import ACTION_NAMES, SEATS
from handmill.functions.actions import (
    AGGRESSIVE,
    CALL,
    CHECK,
    FLOP,
    FOLD,
    VALID_STREET,
    PLAY_ORDER,
    POSTFLOP,
    PREFLOP,
)
from handmill.functions.cards import StartingHand
from handmill.functions.columns import any_flag, decode, flag, named_exprs, only_if
from handmill.learning.classifier import Classifier
from handmill.operators.ordered_scan import (
    Frame,
    OrderedScan,
    lag,
    running_max,
    running_sum,
)
from handmill.sources.inputs import deduplicate_results


def _clipped_log_ratio(numerator: str, denominator: str) -> str:
    """Build SQL for ln(1 + numerator / denominator), clipped so bad values can't dominate a fit."""
    return f"log1p(least(greatest(try_divide({numerator}, {denominator}), 0), 500))"


NEXT_ACTION = Classifier(
    "next_action",
    classes=len(ACTION_NAMES),
    # Preflop or postflop, crossed with 0, 1 or 2+ earlier bets on the street.
    situations=6,
    features={
        "street": "phase",
        "turn_before_flop": f"if({PREFLOP}, least(greatest(action_order, 0), 8), 0)",
        "turn_after_flop": f"if({PREFLOP}, 0, least(greatest(action_order, 0), 8))",
        "limpers": f"if({PREFLOP} AND bets = 0, least(calls, {SEATS}), 0)",
        "may_close_limped_pot": flag(
            f"{PREFLOP} AND bets = 0 AND small_blind_completed"
        ),
        "price_in_pots": _clipped_log_ratio("to_call", "pot_before"),
        "price_in_stacks": "least(greatest(try_divide(to_call, stack), 0), 1)",
        "call_is_all_in": flag("bets > 0 AND to_call >= stack"),
        "pot_in_blinds": _clipped_log_ratio("pot_before", "bb"),
        "was_aggressive": flag("was_aggressive"),
    },
    prior_examples=20,
    regularisation=1e-3,
)


def build_next_action_dataset(actions: DataFrame) -> DataFrame:
    """Return one row per known action on a valid street, with the hand state just before it.

    To avoid leakage, no feature uses the action's own name, amounts or timestamp.
    """
    scan = (
        OrderedScan.over(actions.where(VALID_STREET), ["hand_id"], PLAY_ORDER)
        .add(
            within=["player_id"],
            stack=lag("player_chip"),
            was_aggressive=lag(AGGRESSIVE),
        )
        .add(
            within=["player_id", "phase"],
            paid=running_sum("bet_chip", Frame.BEFORE_ROW),
        )
        .add(pot_before=lag("pot"))
        .add(
            within=["phase"],
            bets=running_sum(flag(AGGRESSIVE), Frame.BEFORE_ROW),
            calls=running_sum(flag(CALL), Frame.BEFORE_ROW),
            to_match=running_max("paid + bet_chip", Frame.BEFORE_ROW),
            small_blind_completed=lag(f"{CALL} AND bet_chip < bb"),
        )
    )
    dataset = scan.rows.selectExpr(
        "* EXCEPT (event_timestamp, bet_chip, pot, player_chip, seat_index, paid, to_match)",
        "to_match - paid AS to_call",
        f"int(if({PREFLOP}, 0, 3) + least(bets, 2)) AS situation",
        f"{decode('action_name', {name: i for i, name in enumerate(ACTION_NAMES)})} AS label",
    )
    return dataset.where("label IS NOT NULL")


FLOP_WIN = Classifier(
    "flop_win",
    classes=2,
    # The number of opponents on the flop.
    situations=SEATS,
    features={
        "raised": flag("last_raise IS NOT NULL"),
        "raised_last": flag("last_raise = hands_last_raise"),
        "called_a_raise": flag("last_raise IS NULL AND hands_last_raise IS NOT NULL"),
    },
    prior_examples=300,
    regularisation=2e-2,
)


def build_flop_win_dataset(actions: DataFrame, results: DataFrame) -> DataFrame:
    """Return one row per player acting on a flop, using information public when it was dealt.

    The label indicates whether the player won chips; it is null if the reward is unknown.
    """
    hand_window = "OVER (PARTITION BY hand_id)"
    player_hands = (
        actions.where(f"({PREFLOP} OR {FLOP}) AND player_id IS NOT NULL")
        .groupBy("hand_id", "player_id")
        .agg(
            *named_exprs(
                on_flop=any_flag(FLOP),
                last_raise=f"max({only_if(f'{PREFLOP} AND {AGGRESSIVE}', 'action_order')})",
            )
        )
    )
    labels = results.selectExpr("hand_id", "player_id", "int(reward_chip > 0) AS label")
    return (
        player_hands.join(deduplicate_results(labels), ["hand_id", "player_id"], "left")
        .selectExpr(
            "*",
            f"int(least(sum(on_flop) {hand_window}, {SEATS}) - 1) AS situation",
            f"max(last_raise) {hand_window} AS hands_last_raise",
        )
        .where("on_flop = 1")
    )


HAND_READING = Classifier(
    "hand_reading",
    classes=2,
    # The player's preflop action: no call or raise, a call, one raise, or multiple raises.
    situations=4,
    features={
        "preflop_stake": _clipped_log_ratio("preflop_chips", "bb"),
        "preflop_calls": "least(preflop_calls, 3)",
        "later_bets": "least(later_bets, 4)",
        "later_calls": "least(later_calls, 4)",
        "later_checks": "least(later_checks, 4)",
        "folded": "folded",
    },
    prior_examples=300,
    regularisation=2e-2,
)


def build_hand_reading_dataset(actions: DataFrame, results: DataFrame) -> DataFrame:
    """Return one row of betting features per hand and non-null player ID.

    The label indicates whether the player showed a strong starting hand; it is null if no cards
    were shown. Players choose what to show, so predictions for unlabelled rows have a selection
    bias towards shown hands.
    """
    betting_features = (
        actions.where("player_id IS NOT NULL")
        .groupBy("hand_id", "player_id")
        .agg(
            *named_exprs(
                preflop_raises=f"count_if({PREFLOP} AND {AGGRESSIVE})",
                preflop_calls=f"count_if({PREFLOP} AND {CALL})",
                preflop_chips=f"sum({only_if(PREFLOP, 'bet_chip')})",
                later_bets=f"count_if({POSTFLOP} AND {AGGRESSIVE})",
                later_calls=f"count_if({POSTFLOP} AND {CALL})",
                later_checks=f"count_if({POSTFLOP} AND {CHECK})",
                folded=any_flag(FOLD),
                bb="max(bb)",
            )
        )
    )
    labels = results.where("array_size(hole_cards) = 2").selectExpr(
        "hand_id", "player_id", f"int({StartingHand('hole_cards').is_strong}) AS label"
    )
    situation = "int(if(preflop_raises > 0, 1 + least(preflop_raises, 2), least(preflop_calls, 1)))"
    return betting_features.join(
        deduplicate_results(labels), ["hand_id", "player_id"], "left"
    ).select("*", *named_exprs(situation=situation))
