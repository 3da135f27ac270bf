"""Approximate aggregations using fixed-size sketches, where exact results would need a large shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from handmill.analytics.habits import build_betting_lines
from handmill.functions.actions import VALID_STREET, PLAY_ORDER, action_letter
from handmill.functions.arithmetic import total
from handmill.functions.columns import named_exprs
from handmill.functions.seats import seated_players
from handmill.functions.times import month_start
from handmill.operators.ordered_scan import OrderedScan, position, lag
from handmill.sources.inputs import deduplicate_hands, deduplicate_results
from handmill.storage.scratch import materialize

# 2^14 registers give a standard error of 0.8 percent.
_HLL_BITS = 14
# Exact up to 2^13 opponents, with a standard error of 1.1 percent above that.
_THETA_BITS = 13
# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 10_000
# The error of an estimated count is at most 3.5 * total hands / _MAX_TRACKED_SEQUENCES.
_MAX_TRACKED_SEQUENCES = 10_000

_SEATED = seated_players("seat_user_ids")


def build_monthly_player_sketches(hands: DataFrame) -> DataFrame:
    """Count hands and build a mergeable HyperLogLog sketch of players per month and game type."""
    return (
        deduplicate_hands(hands)
        .selectExpr("*", f"posexplode_outer({_SEATED}) AS (seat, player_id)")
        .groupBy(*named_exprs(month_start=month_start("start_timestamp")), "game_type")
        .agg(
            *named_exprs(
                hand_count="count_if(coalesce(seat, 0) = 0)",
                players=f"hll_sketch_agg(player_id, {_HLL_BITS})",
            )
        )
    )


def estimate_active_players(sketches: DataFrame) -> DataFrame:
    """Merge sketches across loads to estimate distinct players by month, game type, both and overall."""
    agg_exprs = named_exprs(
        hand_count=total("hand_count"),
        approx_players="hll_sketch_estimate(hll_union_agg(players))",
    )
    keys = ["month_start", "game_type"]
    subtotals = sketches.groupingSets([keys, keys[:1], keys[1:]], *keys).agg(*agg_exprs)
    # Unlike an empty grouping set, a global aggregate returns a row even for empty input.
    return subtotals.unionByName(sketches.agg(*agg_exprs), allowMissingColumns=True)


def count_hands_by_lineup(hands: DataFrame) -> DataFrame:
    """Count hands per lineup: the set of `players` seated together, sorted ascending."""
    hands_by_lineup = deduplicate_hands(hands).groupBy(
        *named_exprs(players=f"sort_array({_SEATED})")
    )
    return hands_by_lineup.agg(*named_exprs(hand_count="count(*)"))


def estimate_distinct_opponents(hands: DataFrame) -> DataFrame:
    """Return each player's hand count and approximate number of distinct opponents.

    Each lineup is sketched once and merged into its members' sketches, which avoids generating
    player pairs. Theta sketches are unaffected by duplicates and input order.
    """
    lineup_sketches = (
        count_hands_by_lineup(hands)
        .selectExpr("*", "explode(players) AS member")
        .groupBy("players", "hand_count")
        .agg(*named_exprs(company=f"theta_sketch_agg(member, {_THETA_BITS})"))
    )
    distinct_players = f"theta_sketch_estimate(theta_union_agg(company, {_THETA_BITS}))"
    return (
        lineup_sketches.selectExpr(
            "explode(players) AS player_id", "hand_count", "company"
        )
        .groupBy("player_id")
        .agg(
            *named_exprs(
                hand_count="sum(hand_count)", approx_opponents=f"{distinct_players} - 1"
            )
        )
    )


def estimate_pot_quantiles(hands: DataFrame, results: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 pot size in big blinds, per game type and blind level."""
    pots = (
        deduplicate_results(results.where("reward_chip IS NOT NULL"))
        .groupBy("hand_id")
        .agg(*named_exprs(pot="sum(reward_chip)"))
        .join(deduplicate_hands(hands.where("bb > 0")), "hand_id")
    )
    quantiles = (
        f"percentile_approx(pot / bb, array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY})"
    )
    return pots.groupBy("game_type", "current_blind_lv").agg(
        *named_exprs(
            hand_count="count(*)",
            p50=f"{quantiles}[0]",
            p90=f"{quantiles}[1]",
            p99=f"{quantiles}[2]",
            max_pot_bb="max(pot / bb)",
        )
    )


def estimate_frequent_sequences(
    actions: DataFrame, min_support: float = 0.0045
) -> DataFrame:
    """Find whole-hand betting sequences whose estimated share of hands is at least `min_support`.

    Every hand is counted by a 64-bit hash of its sequence, so very long hands need no extra space.
    Each task keeps one frequent-items sketch, so the long tail of rare hashes is never shuffled.
    The sequence string is built for only one example hand per reported sequence.
    """
    ordered_actions = OrderedScan.over(
        actions.where(VALID_STREET), ["hand_id"], PLAY_ORDER
    ).add(turn=position(), phase_before=lag("phase"))
    hash_expr = f"bit_xor(xxhash64(turn, phase <=> phase_before, {action_letter('action_name')}))"
    hand_hashes = materialize(
        ordered_actions.rows.groupBy("hand_id").agg(*named_exprs(digest=hash_expr))
    )

    top_k = min(int(1 / min_support) + 1, _MAX_TRACKED_SEQUENCES)
    frequent_hashes = (
        hand_hashes.selectExpr(
            f"approx_top_k(digest, {top_k}, {_MAX_TRACKED_SEQUENCES}) AS top",
            "count(*) AS total_hands",
        )
        .selectExpr("inline(top) AS (digest, approx_hands)", "total_hands")
        .where(f"approx_hands >= {min_support} * total_hands")
    )
    # Both broadcast DataFrames have at most `top_k` rows.
    examples = materialize(
        hand_hashes.join(broadcast(frequent_hashes), "digest")
        .groupBy(*frequent_hashes.columns)
        .agg(*named_exprs(hand_id="min(hand_id)"))
    )
    betting_lines = build_betting_lines(
        actions.join(broadcast(examples), "hand_id", "left_semi"), ["hand_id"]
    )
    return betting_lines.join(examples, "hand_id").selectExpr(
        "line AS betting_sequence", "approx_hands", "total_hands"
    )
