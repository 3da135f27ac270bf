"""Player tendencies: position, bet sizing, betting lines, think time and rolling statistics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from handmill.analytics.money import CHRONOLOGICAL_ORDER
from handmill.functions.actions import (
    AGGRESSIVE,
    FOLD,
    VALID_STREET,
    PLAY_ORDER,
    POSTFLOP,
    PREFLOP,
    VOLUNTARY,
    action_letter,
)
from handmill.functions.arithmetic import total
from handmill.functions.columns import any_flag, named_exprs, only_if
from handmill.functions.times import SECOND_MS, epoch_ms
from handmill.models.mart import MIN_HANDS
from handmill.models.segments import MAX_GAP_SECONDS
from handmill.operators.ordered_scan import (
    Frame,
    OrderedScan,
    group_max,
    lag,
    running_sum,
)
from handmill.operators.ranking import top_per_group
from handmill.sources.inputs import deduplicate_hands
from handmill.storage.scratch import materialize


def compute_position_stats(player_hands: DataFrame, ledger: DataFrame) -> DataFrame:
    """Compute VPIP, PFR and winnings per player and position, plus the player's overall VPIP."""
    join_keys = ["hand_id", "player_id"]
    position_stats = (
        player_hands.join(ledger.select(*join_keys, "net_mbb"), join_keys, "left")
        .groupBy("player_id", "position")
        .agg(
            *named_exprs(
                hand_count="count(*)",
                vpip_hands="sum(is_vpip)",
                pfr_hands="sum(is_pfr)",
                won_hands="sum(won_at_showdown)",
                vpip_rate="avg(is_vpip)",
                pfr_rate="avg(is_pfr)",
                net_mbb=total("net_mbb"),
            )
        )
    )
    player_window = "OVER (PARTITION BY player_id)"
    overall_vpip = f"sum(vpip_hands) {player_window} / sum(hand_count) {player_window} AS overall_vpip_rate"
    return position_stats.selectExpr("* EXCEPT (net_mbb)", overall_vpip, "net_mbb")


def compute_bet_size_stats(actions: DataFrame) -> DataFrame:
    """Count bets and immediate wins by player, street and quarter-pot size bucket (capped at 5).

    A bet wins immediately if it is followed on its street by one or more folds and nothing else.
    """
    bets = (
        OrderedScan.over(
            actions.where(POSTFLOP), ["hand_id", "phase"], ["action_order"]
        )
        .add(
            last_action=group_max("action_order"),
            last_to_stay=group_max(only_if(f"{FOLD} IS NOT TRUE", "action_order")),
        )
        .where(
            "player_id IS NOT NULL AND action_name = 'BET' AND bet_chip > 0 AND pot > bet_chip"
        )
        .derive(quarter_pots="int(least(4 * bet_chip div (pot - bet_chip), 5))")
    )
    size_stats = bets.rows.groupBy("player_id", "phase", "quarter_pots").agg(
        *named_exprs(
            bets="count(*)",
            avg_size="avg(bet_chip / (pot - bet_chip))",
            took_pot="count_if(action_order = last_to_stay AND action_order < last_action)",
        )
    )
    return size_stats.selectExpr(
        "*", "bets / sum(bets) OVER (PARTITION BY player_id, phase) AS share"
    )


def build_betting_lines(
    actions: DataFrame, group_by: Sequence[str], only: str = "true"
) -> DataFrame:
    """Encode each group's actions as a `line` string such as 'C/XC/XF'.

    `only` is a SQL predicate on the group's `last_phase`; non-matching groups get an empty line.
    """
    scan = (
        OrderedScan.over(actions.where(VALID_STREET), group_by, PLAY_ORDER)
        .add(phase_before=lag("phase"), last_phase=group_max("phase"))
        .where(f"({only}) OR phase_before IS NULL")
    )
    token_expr = (
        f"concat(if(phase <> phase_before, '/', ''), {action_letter('action_name')})"
    )
    token_lists = scan.listed(only_if(only, token_expr), "pieces")
    return token_lists.selectExpr(*group_by, "array_join(pieces, '') AS line")


def find_top_betting_lines(actions: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each player's most frequent betting lines for hands in which they acted postflop."""
    player_actions = actions.where("player_id IS NOT NULL")
    line_counts = (
        build_betting_lines(
            player_actions, ["hand_id", "player_id"], only="last_phase > 0"
        )
        .where("line <> ''")
        .groupBy("player_id", "line")
        .agg(*named_exprs(hand_count="count(*)"))
    )
    order_by = ["hand_count DESC", "line"]
    top_lines = top_per_group(line_counts, ["player_id"], order_by, top_n, "line_rank")
    totals = line_counts.groupBy("player_id").agg(
        *named_exprs(all_hands="sum(hand_count)")
    )
    return top_lines.join(totals, "player_id").selectExpr(
        "player_id",
        "line_rank",
        "line",
        "hand_count",
        "hand_count / all_hands AS share",
    )


def with_think_time(actions: DataFrame) -> DataFrame:
    """Add `think_ms`, the time since the previous action on the same street.

    It is null for a street's first action, and when re-sent or out-of-order actions make it <= 0.
    """
    scan = (
        OrderedScan.over(
            actions.where(VALID_STREET), ["hand_id", "phase"], ["action_order"]
        )
        .derive(acted_ms=epoch_ms("event_timestamp"))
        .add(previous_ms=lag("acted_ms"))
        .derive(think_ms=only_if("acted_ms > previous_ms", "acted_ms - previous_ms"))
    )
    return scan.rows.drop("previous_ms")


def compute_think_time_stats(actions: DataFrame) -> DataFrame:
    """Compute the exact median, 90th percentile and maximum think time per player and action type.

    Quantiles are computed from a histogram with one row per distinct millisecond value, so the
    per-player sort scales with the number of distinct values rather than the number of actions.
    """
    histogram = (
        with_think_time(actions)
        .where(
            "think_ms IS NOT NULL AND player_id IS NOT NULL AND action_name IS NOT NULL"
        )
        .groupBy("player_id", "action_name", "think_ms")
        .count()
        .selectExpr(
            "*",
            "sum(count) OVER (PARTITION BY player_id, action_name ORDER BY think_ms) AS at_most",
            "sum(count) OVER (PARTITION BY player_id, action_name) AS timed",
        )
    )
    return histogram.groupBy("player_id", "action_name").agg(
        *named_exprs(
            actions="sum(count)",
            median_ms=f"min({only_if('2 * at_most >= timed', 'think_ms')})",
            p90_ms=f"min({only_if('10 * at_most >= 9 * timed', 'think_ms')})",
            max_ms="max(think_ms)",
            over_limit=total(
                only_if(f"think_ms > {MAX_GAP_SECONDS * SECOND_MS}", "count")
            ),
        )
    )


def compute_rolling_player_stats(
    hands: DataFrame,
    actions: DataFrame,
    window_hands: int = 100,
    min_hands: int = MIN_HANDS,
) -> DataFrame:
    """Compute each player's cumulative and rolling VPIP and PFR as of the start of every hand.

    A rolling count is the running count minus its value `window_hands` hands earlier. That value
    is a one-row lag partitioned by hand number modulo `window_hands`, so the cost is independent
    of the window size and the window can span slices of a long player history.
    """
    player_hands = (
        actions.where("player_id IS NOT NULL")
        .groupBy("hand_id", "player_id")
        .agg(
            *named_exprs(
                vpip=any_flag(f"{PREFLOP} AND {VOLUNTARY}"),
                pfr=any_flag(f"{PREFLOP} AND {AGGRESSIVE}"),
            )
        )
        .join(deduplicate_hands(hands).select(*CHRONOLOGICAL_ORDER), "hand_id")
    )
    scan = (
        OrderedScan.over(materialize(player_hands), ["player_id"], CHRONOLOGICAL_ORDER)
        .add(
            prior_hands=running_sum("1", Frame.BEFORE_ROW),
            prior_vpip=running_sum("vpip", Frame.BEFORE_ROW),
            prior_pfr=running_sum("pfr", Frame.BEFORE_ROW),
        )
        .derive(remainder=f"prior_hands % {window_hands}")
        .add(within=["remainder"], old_vpip=lag("prior_vpip"), old_pfr=lag("prior_pfr"))
    )

    def build_rate_expr(style: str) -> str:
        rate = f"(prior_{style} - coalesce(old_{style}, 0)) / least(prior_hands, {window_hands})"
        return only_if(f"prior_hands >= {max(min_hands, 1)}", rate)

    return scan.rows.select(
        "hand_id",
        "player_id",
        "prior_hands",
        "prior_vpip",
        "prior_pfr",
        *named_exprs(
            recent_vpip_rate=build_rate_expr("vpip"),
            recent_pfr_rate=build_rate_expr("pfr"),
        ),
    )
