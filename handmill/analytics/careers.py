"""Player history metrics: cohort retention, tournament results and tilt after losses."""

from pyspark.sql import DataFrame

from handmill.analytics.money import CHRONOLOGICAL_ORDER
from handmill.functions.arithmetic import ratio
from handmill.functions.columns import named_exprs, only_if
from handmill.functions.seats import seated_players
from handmill.functions.times import month_start
from handmill.operators.ordered_scan import Frame, OrderedScan, position, running_max
from handmill.sources.inputs import deduplicate_results
from handmill.storage.scratch import materialize

BIG_LOSS_MBB = 20_000
TILT_WINDOW_HANDS = 10


def compute_cohort_retention(hands: DataFrame) -> DataFrame:
    """Compute monthly retention, with players grouped into cohorts by their first active month."""
    active_months = hands.selectExpr(
        f"{month_start('start_timestamp')} AS month",
        f"explode({seated_players('seat_user_ids')}) AS player_id",
    ).distinct()
    cohorts = (
        active_months.selectExpr(
            "*", "min(month) OVER (PARTITION BY player_id) AS first_month"
        )
        .groupBy(
            "first_month",
            *named_exprs(months_later="int(months_between(month, first_month))"),
        )
        .agg(*named_exprs(players="count(*)"))
    )
    cohort_size = "max(players) OVER (PARTITION BY first_month)"
    return cohorts.selectExpr("*", f"players / {cohort_size} AS share")


def summarize_tournament_results(results: DataFrame) -> DataFrame:
    """Summarize each player's completed tournaments, wins and finishing positions."""
    finishes = deduplicate_results(results.where("ranking >= 1"))
    return finishes.groupBy("player_id").agg(
        *named_exprs(
            tournaments="count(*)",
            wins="count_if(ranking = 1)",
            top_three="count_if(ranking <= 3)",
            best_place="min(ranking)",
            avg_place="avg(ranking)",
        )
    )


def compute_tilt_stats(
    ledger: DataFrame,
    big_loss_mbb: int = BIG_LOSS_MBB,
    window_hands: int = TILT_WINDOW_HANDS,
) -> DataFrame:
    """Compare post-loss and baseline voluntary play rates for each player with a big loss."""
    hands = ledger.selectExpr(
        "player_id",
        *CHRONOLOGICAL_ORDER,
        f"net_mbb <= {-big_loss_mbb} AS lost_big",
        "invested > forced AS pays",
    )
    scan = (
        OrderedScan.over(materialize(hands), ["player_id"], CHRONOLOGICAL_ORDER)
        .add(played=position())
        .add(last_big_loss=running_max(only_if("lost_big", "played"), Frame.BEFORE_ROW))
        .derive(is_sore=f"(played - last_big_loss <= {window_hands}) IS TRUE")
    )
    player_stats = scan.rows.groupBy("player_id").agg(
        *named_exprs(
            big_losses="count_if(lost_big)",
            hands_after_loss="count_if(is_sore)",
            other_hands="count_if(NOT is_sore)",
            play_rate_after_loss=ratio(
                "count_if(is_sore AND pays)", "count_if(is_sore)"
            ),
            usual_play_rate=ratio(
                "count_if(NOT is_sore AND pays)", "count_if(NOT is_sore)"
            ),
        )
    )
    return player_stats.where("big_losses > 0")
