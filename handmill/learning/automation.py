"""Detect likely bot accounts from unusually consistent play.

A flag marks an account for review and is not proof of automation, so every screened account is
returned with its metrics.
"""

from pyspark.sql import DataFrame

from handmill.analytics.habits import with_think_time
from handmill.functions.actions import POSTFLOP
from handmill.functions.columns import literal, named_exprs, only_if
from handmill.functions.seats import seated_players
from handmill.functions.times import DAY_MS, HOUR_MS, epoch_ms
from handmill.storage.scratch import materialize

MIN_TIMED_ACTIONS = 20
MIN_BETS = 10
MIN_DAYS = 7

# Thresholds at which long daily activity or a near-constant daily start time suggests a bot.
EXCESSIVE_DAILY_HOURS = 20
START_TIME_SPREAD_MINUTES = 5

# Minimum z-score for a signal to add to the score. An account is flagged when its total reaches twice
# this value. Neither hours nor bet sizing can flag an account alone, as humans have habits too.
SIGNAL_THRESHOLD = 3.0

# Lower bound that keeps ln(spread) finite for accounts with zero variance.
_MIN_SPREAD = 0.01
# Interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349


def detect_automated_accounts(hands: DataFrame, actions: DataFrame) -> DataFrame:
    """Return metrics, `reasons`, `score` and `flagged` for each account that was seated or acted.

    The spreads are the standard deviations of log think time and log bet-to-pot ratio. Each is
    converted to a z-score using the median and IQR across all accounts, which are robust to a
    minority of bots. Small samples need a larger deviation to trigger a signal. With too few timed
    actions or bets, that spread and its z-score are null and the other signals still apply.
    """
    variability = materialize(_compute_action_variability(actions))
    timing_quartiles, sizing_quartiles = variability.selectExpr(
        "percentile_approx(ln(timing_spread), array(0.25, 0.5, 0.75))",
        "percentile_approx(ln(sizing_spread), array(0.25, 0.5, 0.75))",
    ).first()
    signals = {
        "uniform_timing": "timing_z",
        "fixed_bet_sizes": f"if(sizing_z >= {SIGNAL_THRESHOLD}, {SIGNAL_THRESHOLD}D, 0)",
        "machine_hours": f"""if(longest_day_hours >= {EXCESSIVE_DAILY_HOURS}
            OR start_jitter_minutes <= {START_TIME_SPREAD_MINUTES}, {SIGNAL_THRESHOLD}D, 0)""",
    }
    conditions = {
        name: f"{strength} >= {SIGNAL_THRESHOLD}" for name, strength in signals.items()
    }
    reasons = ", ".join(
        only_if(condition, literal(name)) for name, condition in conditions.items()
    )
    score = " + ".join(
        f"if({conditions[name]}, {strength}, 0)" for name, strength in signals.items()
    )
    return (
        variability.join(_compute_daily_activity(hands), "player_id", "full")
        .fillna(0, ["timed_actions", "bets", "days"])
        .select(
            "*",
            *named_exprs(
                timing_z=_regularity_z_score(
                    "timing_spread", "timed_actions", timing_quartiles
                ),
                sizing_z=_regularity_z_score("sizing_spread", "bets", sizing_quartiles),
            ),
        )
        .select("*", *named_exprs(reasons=f"concat_ws(',', {reasons})", score=score))
        .select("*", *named_exprs(flagged=f"score >= {2 * SIGNAL_THRESHOLD}"))
    )


def _compute_action_variability(actions: DataFrame) -> DataFrame:
    is_bet = f"{POSTFLOP} AND action_name = 'BET' AND bet_chip > 0 AND pot > bet_chip"
    bet_to_pot_ratio = only_if(is_bet, "bet_chip / (pot - bet_chip)")

    def stddev_of_log(value: str, min_samples: int) -> str:
        stddev = f"greatest(stddev_samp(ln({value})), {_MIN_SPREAD}D)"
        return only_if(f"count({value}) >= {min_samples}", stddev)

    return (
        with_think_time(actions)
        .where("player_id IS NOT NULL")
        .groupBy("player_id")
        .agg(
            *named_exprs(
                timed_actions="count(think_ms)",
                timing_spread=stddev_of_log("think_ms", MIN_TIMED_ACTIONS),
                bets=f"count({bet_to_pot_ratio})",
                sizing_spread=stddev_of_log(bet_to_pot_ratio, MIN_BETS),
            )
        )
    )


def _compute_daily_activity(hands: DataFrame) -> DataFrame:
    """Compute each player's active days, maximum distinct hours per day and start time jitter."""
    daily_activity = (
        hands.selectExpr(
            "date(start_timestamp) AS day",
            f"pmod({epoch_ms('start_timestamp')}, {DAY_MS}) AS ms_of_day",
            "seat_user_ids",
        )
        .selectExpr("*", f"explode({seated_players('seat_user_ids')}) AS player_id")
        .groupBy("player_id", "day")
        .agg(
            *named_exprs(
                hours=f"bit_count(bit_or(shiftleft(1, int(ms_of_day div {HOUR_MS}))))",
                start_angle=f"2 * pi() * min(ms_of_day) / {DAY_MS}",
            )
        )
    )
    # Time of day wraps around at midnight, so use the circular standard deviation.
    mean_resultant_length = (
        "least(hypot(avg(cos(start_angle)), avg(sin(start_angle))), 1)"
    )
    jitter_minutes = (
        f"sqrt(abs(2 * ln({mean_resultant_length}))) / (2 * pi()) * 24 * 60"
    )
    return daily_activity.groupBy("player_id").agg(
        *named_exprs(
            days="count(*)",
            longest_day_hours="max(hours)",
            start_jitter_minutes=only_if(f"count(*) >= {MIN_DAYS}", jitter_minutes),
        )
    )


def _regularity_z_score(
    spread: str, sample_count: str, quartiles: list[float] | None
) -> str:
    """Return how many standard deviations the log spread is below the median, or null if unknown."""
    if quartiles is None:
        return "double(NULL)"
    q1, median, q3 = quartiles
    between_player_variance = ((q3 - q1) / _IQR_PER_STDDEV) ** 2
    sampling_variance = f"0.5D / greatest({sample_count} - 1, 1)"
    return f"({median}D - ln({spread})) / sqrt({between_player_variance}D + {sampling_variance})"
