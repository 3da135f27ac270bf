"""Data quality checks on staged hands: pot totals, betting rules and dealt cards."""

from pyspark.sql import DataFrame

from handmill.codes import HIDDEN_CARD
from handmill.functions.actions import CHECK, FOLD, VALID_STREET, PLAY_ORDER, POSTFLOP
from handmill.functions.arithmetic import ratio
from handmill.functions.cards import DECK_SIZE, card_text, is_card
from handmill.functions.columns import is_in, literal, named_exprs, only_if
from handmill.operators.hand_strength import card_bit, card_set
from handmill.operators.ordered_scan import (
    Frame,
    OrderedScan,
    position,
    lag,
    running_max,
    running_sum,
)
from handmill.sources.inputs import deduplicate_hands, deduplicate_results

# Maps each no-limit betting rule to a SQL predicate that matches violations.
BETTING_RULES = {
    "small_bet": "action_name = 'BET' AND bet_chip < bb",
    "small_raise": f"action_name = 'RAISE' AND {POSTFLOP} AND street_total < 2 * total_to_match",
    "paid_check_or_fold": f"({CHECK} OR {FOLD}) AND bet_chip <> 0",
    "all_in_keeps_chips": "action_name = 'ALL_IN' AND player_chip <> 0",
    "acts_after_exit": "has_left",
}


def reconcile_pots(actions: DataFrame, results: DataFrame) -> DataFrame:
    """Check that each hand's pot increments match the bets and its final pot matches the payout."""
    pots = (
        OrderedScan.over(actions.where(VALID_STREET), ["hand_id"], PLAY_ORDER)
        .add(step=position(), pot_before=lag("pot"))
        .rows.groupBy("hand_id")
        .agg(
            *named_exprs(
                last_pot="max_by(pot, step)",
                broken="count_if(pot <> pot_before + bet_chip)",
            )
        )
    )
    payouts = (
        deduplicate_results(results)
        .groupBy("hand_id")
        .agg(*named_exprs(paid_out="sum(reward_chip)"))
    )
    status = """
        CASE WHEN last_pot IS NULL OR paid_out IS NULL THEN 'incomplete'
             WHEN last_pot <> paid_out THEN 'payout_differs'
             WHEN broken > 0 THEN 'broken_steps'
             ELSE 'ok'
        END"""
    return pots.join(payouts, "hand_id", "full").select(
        "hand_id",
        "last_pot",
        "paid_out",
        *named_exprs(broken_steps="coalesce(broken, 0)", status=status),
    )


def audit_betting(actions: DataFrame) -> DataFrame:
    """Return one row per action and violated rule in `BETTING_RULES`."""
    valid_actions = actions.where(f"{VALID_STREET} AND player_id IS NOT NULL")
    is_fold_or_all_in = is_in("action_name", ["FOLD", "ALL_IN"])
    scan = (
        OrderedScan.over(valid_actions, ["hand_id"], PLAY_ORDER)
        .add(
            within=["player_id"],
            has_left=running_max(is_fold_or_all_in, Frame.BEFORE_ROW),
        )
        .add(within=["player_id", "phase"], street_total=running_sum("bet_chip"))
        .add(
            within=["phase"],
            total_to_match=running_max("street_total", Frame.BEFORE_ROW),
        )
    )
    violation_exprs = ", ".join(
        only_if(predicate, literal(rule)) for rule, predicate in BETTING_RULES.items()
    )
    rule_results = scan.rows.selectExpr(
        "hand_id",
        *PLAY_ORDER,
        f"explode(array({violation_exprs})) AS rule",
        "player_id",
    )
    return rule_results.where("rule IS NOT NULL")


def audit_cards(hands: DataFrame, results: DataFrame) -> DataFrame:
    """Return one row per hand and invalid or duplicate card, with its board and hole card counts."""
    board_cards = deduplicate_hands(
        hands.where("array_size(community_cards) > 0")
    ).selectExpr(
        "hand_id", "explode(community_cards) AS card", "bigint(NULL) AS player_id"
    )
    hole_cards = deduplicate_results(
        results.where("array_size(hole_cards) > 0")
    ).selectExpr("hand_id", "explode(hole_cards) AS card", "player_id")
    return (
        board_cards.union(hole_cards)
        .where(f"card <> {HIDDEN_CARD}")
        .groupBy("hand_id", "card")
        .agg(
            *named_exprs(
                problem=f"if({is_card('card')}, 'dealt_twice', 'not_a_card')",
                on_board="count_if(player_id IS NULL)",
                in_holes="count(player_id)",
                player_ids="sort_array(collect_set(player_id))",
            )
        )
        .where("problem = 'not_a_card' OR on_board + in_holes > 1")
    )


def audit_flop_distribution(hands: DataFrame) -> DataFrame:
    """Compare each card's observed flop frequency with the frequency expected from a fair deal.

    `z_score` is in standard deviations; with 52 cards, values up to about 3 are expected by chance.
    """
    flops = hands.select("hand_id", *named_exprs(flop=card_set("community_cards", 3)))
    counts = ", ".join(
        f"count_if(flop & {card_bit(card)} <> 0)" for card in range(DECK_SIZE)
    )
    probability = f"(3 / {DECK_SIZE})"
    return (
        deduplicate_hands(flops.where("bit_count(flop) = 3"))
        .selectExpr(
            f"array({counts}) AS counts", f"count(*) * {probability} AS expected"
        )
        .selectExpr("posexplode(counts) AS (card, seen)", "expected")
        .selectExpr(
            f"{card_text('card')} AS card",
            "seen",
            "expected",
            f"{ratio('seen - expected', f'sqrt(expected * (1 - {probability}))')} AS z_score",
        )
    )
