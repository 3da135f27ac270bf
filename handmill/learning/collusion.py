"""Screen player pairs for soft play and chip passing.

Each pair is compared with the same two players' baseline from their other hands, so passive play
or a skill gap alone does not look suspicious. A flag marks a pair for review; it is not proof of
collusion.
"""

from statistics import NormalDist

from pyspark.sql import DataFrame

from handmill.functions.actions import AGGRESSIVE, POSTFLOP
from handmill.functions.arithmetic import ratio, total
from handmill.functions.columns import named_exprs, only_if
from handmill.network.meetings import MIN_SHARED_HANDS, explode_seat_pairs
from handmill.operators.salting import salted_join
from handmill.storage.scratch import materialize

# Family-wise error rate: the accepted probability of flagging at least one honest pair.
FALSE_ALARM_RATE = 0.05

# Smoothing priors for player baselines: pseudo-actions at the global aggression rate, and
# break-even pseudo-encounters for winnings.
_PRIOR_ACTIONS = 10
_PRIOR_ENCOUNTERS = 200

_SIDE_TOTALS = ("encounters", "actions", "attacks", "gain")


def detect_colluding_pairs(
    ledger: DataFrame, actions: DataFrame, min_shared_hands: int = MIN_SHARED_HANDS
) -> DataFrame:
    """Return metrics, two z-scores, `reasons` and `flagged` for each pair with enough shared hands.

    `soft_play_z` is high when the players bet and raise less than usual when both play postflop.
    `chip_passing_z` is high when chips move in one direction more consistently than their other
    results explain. `passed_mbb` is the net transfer from player_a to player_b.
    """
    pairs = materialize(_aggregate_player_pairs(ledger, actions))
    players = materialize(
        pairs.selectExpr("inline(array(a, b))")
        .groupBy("id")
        .agg(*named_exprs(**{name: f"sum({name})" for name in _SIDE_TOTALS}))
    )
    global_rate = (
        players.selectExpr("(sum(attacks) + 1) / (sum(actions) + 2)").first()[0] or 0.5
    )
    candidates = pairs.where(f"a.encounters >= {min_shared_hands}")
    for side in "ab":
        totals = players.selectExpr(f"id AS player_{side}", f"struct(*) AS all_{side}")
        candidates = salted_join(
            candidates, totals, [f"player_{side}"], ["player_a", "player_b"]
        )
    scored = materialize(_score_pairs(candidates, global_rate))

    # Actions within a hand are correlated, so z-scores are overdispersed even for honest pairs.
    pair_count, median_abs_z = scored.selectExpr(
        "greatest(count(*), 1)", "coalesce(percentile_approx(abs(soft_play_z), 0.5), 0)"
    ).first()
    threshold = -NormalDist().inv_cdf(FALSE_ALARM_RATE / (3 * pair_count))
    dispersion = max(median_abs_z / NormalDist().inv_cdf(0.75), 1)
    reasons = f"""concat_ws(',', {only_if(f"soft_play_z > {threshold * dispersion}", "'soft_play'")},
                                 {only_if(f"chip_passing_z > {threshold}", "'chip_passing'")})"""
    return scored.select("*", *named_exprs(reasons=reasons, flagged=f"{reasons} <> ''"))


def _aggregate_player_pairs(ledger: DataFrame, actions: DataFrame) -> DataFrame:
    """Return one row per pair that shared a hand, with `_SIDE_TOTALS` in structs `a` and `b`."""
    postflop_counts = (
        actions.where(POSTFLOP)
        .groupBy("hand_id", "player_id")
        .agg(*named_exprs(actions="count(*)", attacks=f"count_if({AGGRESSIVE})"))
    )
    hands = (
        ledger.join(postflop_counts, ["hand_id", "player_id"], "left")
        .groupBy("hand_id")
        .agg(
            *named_exprs(
                seats="sort_array(collect_list(struct(player_id, net_mbb, actions, attacks)))",
                gains="greatest(sum(greatest(net_mbb, 0)), 1)",
            )
        )
    )

    def transfer(loser: str, winner: str) -> str:
        return (
            f"greatest(-{loser}.net_mbb, 0) * (greatest({winner}.net_mbb, 0) / gains)"
        )

    def aggregate_side(player: str, opponent: str, gain: str) -> str:
        return f"""struct(
            min({player}.player_id) AS id, count(*) AS encounters,
            {total(only_if(f"{opponent}.actions > 0", f"{player}.actions"))} AS actions,
            {total(only_if(f"{opponent}.actions > 0", f"{player}.attacks"))} AS attacks,
            {gain} AS gain)"""

    return (
        explode_seat_pairs(hands, "seats")
        .select(
            "a",
            "b",
            *named_exprs(passed=f"{transfer('a', 'b')} - {transfer('b', 'a')}"),
        )
        .groupBy(*named_exprs(player_a="a.player_id", player_b="b.player_id"))
        .agg(
            *named_exprs(
                a=aggregate_side("a", "b", "-sum(passed)"),
                b=aggregate_side("b", "a", "sum(passed)"),
                passed_squares="sum(passed * passed)",
            )
        )
    )


def _score_pairs(pairs: DataFrame, global_rate: float) -> DataFrame:
    def baseline_total(side: str, metric: str) -> str:
        return f"(all_{side}.{metric} - {side}.{metric})"

    def baseline_rate(side: str) -> str:
        aggressive_count = (
            f"{baseline_total(side, 'attacks')} + {_PRIOR_ACTIONS * global_rate}D"
        )
        return f"({aggressive_count}) / ({baseline_total(side, 'actions')} + {_PRIOR_ACTIONS})"

    def variance(side: str) -> str:
        uncertainty = (
            f"{side}.actions / ({baseline_total(side, 'actions')} + {_PRIOR_ACTIONS})"
        )
        return f"{side}.actions * rate_{side} * (1 - rate_{side}) * (1 + {uncertainty})"

    def baseline_gain(side: str) -> str:
        encounters = f"{baseline_total(side, 'encounters')} + {_PRIOR_ENCOUNTERS}"
        return f"{baseline_total(side, 'gain')} / ({encounters})"

    # A skill gap can explain some or all of a transfer, but never increases the score.
    skill_transfer = f"a.encounters * ({baseline_gain('b')} - {baseline_gain('a')})"
    excess_transfer = (
        f"greatest(abs(b.gain) - greatest(sign(b.gain) * {skill_transfer}, 0), 0)"
    )
    expected = "a.actions * rate_a + b.actions * rate_b"
    return pairs.select(
        "*", *named_exprs(rate_a=baseline_rate("a"), rate_b=baseline_rate("b"))
    ).select(
        "player_a",
        "player_b",
        *named_exprs(
            hand_count="a.encounters",
            shared_flop_actions="a.actions + b.actions",
            attacks="a.attacks + b.attacks",
            expected_attacks=expected,
            soft_play_z=ratio(
                f"{expected} - a.attacks - b.attacks",
                f"sqrt({variance('a')} + {variance('b')})",
            ),
            passed_mbb="b.gain",
            # Normalise by the pair's own volatility so a single large pot scores at most 1.
            chip_passing_z=ratio(excess_transfer, "sqrt(passed_squares)"),
        ),
    )
