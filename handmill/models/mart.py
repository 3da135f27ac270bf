"""Player statistics: additive counts per player and the ratios derived from them."""

from pyspark.sql import DataFrame

from handmill.codes import TOURNAMENT
from handmill.functions.arithmetic import capped_ratio, ratio, rounded_ratio, total
from handmill.functions.columns import any_flag, flag, named_exprs
from handmill.models.player_hands import STYLE_FLAGS
from handmill.sources.inputs import deduplicate_hands

# Minimum sample size for a player's ratios to be meaningful.
MIN_HANDS = 10

# Maps each mart ratio to (division function, numerator, denominator).
# The function determines rounding and capping.
RATIO_DEFINITIONS = {
    "vpip_ratio": (capped_ratio, "vpip_hands", "total_hands"),
    "pfr_ratio": (capped_ratio, "pfr_hands", "total_hands"),
    "threebet_ratio": (capped_ratio, "threebet_hands", "total_hands"),
    "flopcb_ratio": (capped_ratio, "flopcb_hands", "saw_flop"),
    "aggression_factor": (rounded_ratio, "aggressive", "passive"),
    "aggression_frequency": (capped_ratio, "aggressive", "(aggressive+passive)"),
    "went_to_showdown_ratio": (capped_ratio, "showdown_hands", "saw_flop"),
    "won_when_saw_flop_ratio": (capped_ratio, "won_flop", "saw_flop"),
    "won_at_showdown_ratio": (capped_ratio, "won_hands", "showdown_hands"),
    "flop_seen_ratio": (capped_ratio, "saw_flop", "total_hands"),
    "turn_seen_ratio": (capped_ratio, "saw_turn", "saw_flop"),
    "river_seen_ratio": (capped_ratio, "saw_river", "saw_turn"),
    "won_after_flop_ratio": (capped_ratio, "won_flop", "saw_flop"),
    "won_after_turn_ratio": (capped_ratio, "won_turn", "saw_turn"),
    "won_after_river_ratio": (capped_ratio, "won_river", "saw_river"),
    "avg_profit_per_hand": (ratio, "total_profit", "result_rows"),
    "roi": (rounded_ratio, "total_profit", "total_invested"),
}

_STYLE_STATS = ("vpip", "pfr", "threebet", "flopcb")
_POSTFLOP_STREETS = ("flop", "turn", "river")


def aggregate_player_stats(
    hands: DataFrame,
    player_streets: DataFrame,
    player_hands: DataFrame,
    once_per_hand: bool = False,
) -> DataFrame:
    """Return one row per player with the counts and sums underlying the statistics.

    Preflop style metrics cover all hands. Results count in tournaments only, and streets, showdowns
    and aggression only where the player's cards weren't mucked. Profit and investment count once
    per street that the player acted on, unless `once_per_hand` is set.

    Rows are first aggregated by hand and player, so distinct counts become plain sums that are
    partially aggregated before the shuffle, regardless of skew in hands per player.
    """
    outcomes = player_hands.selectExpr(
        "hand_id",
        "player_id",
        f"{flag('array_size(hole_cards) IS DISTINCT FROM 0')} AS shown",
        "went_to_showdown",
        "won_at_showdown",
        "net_profit",
        "total_invested",
    )
    # Both inputs have few rows per hand, so one shuffle on hand_id serves the groupBy and the join.
    combined = player_streets.unionByName(
        outcomes, allowMissingColumns=True
    ).repartition("hand_id")
    player_hand_stats = combined.groupBy("hand_id", "player_id").agg(
        *named_exprs(
            streets="count(aggressive_actions)",
            aggressive="sum(aggressive_actions)",
            passive="sum(passive_actions)",
            **{style: f"max({style})" for style in STYLE_FLAGS},
            **{
                street: any_flag(f"phase_name = '{street.upper()}'")
                for street in _POSTFLOP_STREETS
            },
            shown="max(shown)",
            showdown="max(went_to_showdown)",
            won="max(won_at_showdown)",
            profit="max(net_profit)",
            invested="max(total_invested)",
        )
    )
    has_tournament_result = flag(f"game_type = '{TOURNAMENT}' AND shown IS NOT NULL")
    per_hand = (
        player_hand_stats.where("streets > 0")
        .join(deduplicate_hands(hands).select("hand_id", "game_type"), "hand_id")
        .selectExpr(
            "*",
            f"{has_tournament_result} * shown AS counted",
            f"{has_tournament_result} * {1 if once_per_hand else 'streets'} AS weight",
        )
    )
    return per_hand.groupBy("player_id").agg(
        *named_exprs(
            total_hands="count(*)",
            vpip_hands="sum(is_vpip)",
            pfr_hands="sum(is_pfr)",
            threebet_hands="sum(is_3bet)",
            flopcb_hands="sum(cbet_flop)",
            showdown_hands=total("counted * showdown"),
            won_hands=total("counted * won"),
            **{
                f"saw_{street}": total(f"counted * {street}")
                for street in _POSTFLOP_STREETS
            },
            **{
                f"won_{street}": total(f"counted * {street} * won")
                for street in _POSTFLOP_STREETS
            },
            aggressive=total("counted * aggressive"),
            passive=total("counted * passive"),
            result_rows=total("weight"),
            total_profit=total("weight * profit"),
            total_invested=total("weight * invested"),
        )
    )


def compute_player_ratios(counts: DataFrame, min_hands: int = MIN_HANDS) -> DataFrame:
    """Compute ratios from `aggregate_player_stats` for players with at least `min_hands` hands."""
    ratio_exprs = {
        name: ratio_fn(*operands)
        for name, (ratio_fn, *operands) in RATIO_DEFINITIONS.items()
    }
    # Column order: each style count next to its ratio, and the two totals before their ratios.
    style_cols = [
        f"{style}_{suffix}" for style in _STYLE_STATS for suffix in ("hands", "ratio")
    ]
    *other_ratio_cols, avg_profit_col, roi_col = (
        name for name in ratio_exprs if name not in style_cols
    )
    profit_cols = ["total_profit", "total_invested", avg_profit_col, roi_col]
    with_ratios = counts.where(f"total_hands >= {min_hands}").select(
        "*", *named_exprs(**ratio_exprs)
    )
    return with_ratios.select(
        "player_id", "total_hands", *style_cols, *other_ratio_cols, *profit_cols
    )
