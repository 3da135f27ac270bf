"""Chip accounting: per-hand stakes and winnings, stacks, side pots and results over time."""

from pyspark.sql import DataFrame

from handmill.functions.actions import FOLD, VALID_STREET, PLAY_ORDER
from handmill.functions.arithmetic import ratio, total
from handmill.functions.columns import any_flag, flag, named_exprs, only_if, struct_of
from handmill.functions.seats import seat_of, seated_players
from handmill.functions.times import month_start
from handmill.models.mart import MIN_HANDS
from handmill.operators.ordered_scan import (
    OrderedScan,
    position,
    running_max,
    running_sum,
)
from handmill.operators.ranking import top_per_group
from handmill.sources.inputs import deduplicate_hands
from handmill.storage.scratch import materialize

# Sort keys for a player's hands.
CHRONOLOGICAL_ORDER = ("start_timestamp", "hand_id")


def build_ledger(hands: DataFrame, actions: DataFrame, results: DataFrame) -> DataFrame:
    """Build the ledger of chips invested and won by each seated player in each fully logged hand.

    Blinds and antes count in full. `net_mbb` is the net result in thousandths of a big blind,
    which makes different stakes comparable; `folded` and `hand_ranking` describe the outcome.

    Seats, bets and rewards are unioned and aggregated once by hand and player. This aggregation
    also collapses duplicate and re-sent rows before the shuffle.
    """
    hands = hands.where("bb > 0")
    seats = hands.selectExpr(
        "hand_id",
        f"explode({seated_players('seat_user_ids')}) AS player_id",
        "true AS is_seat",
    )
    bets = actions.selectExpr(
        "hand_id", "player_id", "bet_chip", f"{flag(FOLD)} AS folded"
    )
    rewards = results.selectExpr(
        "hand_id", "player_id", "coalesce(reward_chip, 0) AS reward", "hand_ranking"
    )
    hand_window = "OVER (PARTITION BY hand_id)"
    player_totals = (
        seats.unionByName(bets, allowMissingColumns=True)
        .unionByName(rewards, allowMissingColumns=True)
        .groupBy("hand_id", "player_id")
        .agg(
            *named_exprs(
                is_seated=any_flag("is_seat"),
                bets=total("bet_chip"),
                folded="max(folded)",
                reward="max(reward)",
                hand_ranking="max(hand_ranking)",
            )
        )
        .select(
            "*",
            *named_exprs(
                actors=f"count(folded) {hand_window}",
                paid=f"count(reward) {hand_window}",
            ),
        )
        .where("is_seated = 1 AND actors > 0 AND paid > 0")
    )
    forced_bets = """
        coalesce(ante, 0) + if(seat_index = sb_seat, coalesce(sb, 0), 0)
                          + if(seat_index = bb_seat, bb, 0)"""
    return (
        player_totals.join(deduplicate_hands(hands), "hand_id")
        .select("*", *named_exprs(seat_index=seat_of("seat_user_ids", "player_id")))
        .select("*", *named_exprs(forced=forced_bets))
        .select("*", *named_exprs(net="coalesce(reward, 0) - forced - bets"))
        .selectExpr(
            "hand_id",
            "player_id",
            "seat_index",
            "start_timestamp",
            "game_type",
            "forced",
            "forced + bets AS invested",
            "coalesce(reward, 0) AS reward",
            "net",
            "1000 * net div bb AS net_mbb",
            "folded <=> 1 AS folded",
            "hand_ranking",
            "bb",
        )
    )


def summarize_winnings(ledger: DataFrame, min_hands: int = MIN_HANDS) -> DataFrame:
    """Compute totals, win rate (bb/100) and its standard error per player and game type."""
    return (
        ledger.groupBy("player_id", "game_type")
        .agg(
            *named_exprs(
                hand_count="count(*)",
                **{
                    column: f"sum({column})"
                    for column in ("invested", "reward", "net", "net_mbb")
                },
                roi=ratio("sum(reward)", "sum(invested)"),
                bb_per_100="sum(net_mbb) / count(*) / 10",
                std_error="stddev_samp(net_mbb) / 10 / sqrt(count(*))",
            )
        )
        .where(f"hand_count >= {min_hands}")
    )


def build_monthly_leaderboard(
    ledger: DataFrame, top_n: int = 10, min_hands: int = MIN_HANDS
) -> DataFrame:
    """Rank the top winners per month and game type, including the number of qualifying players."""
    group_keys = ["month_start", "game_type"]
    player_totals = (
        ledger.groupBy(
            *named_exprs(month_start=month_start("start_timestamp")),
            "game_type",
            "player_id",
        )
        .agg(*named_exprs(hand_count="count(*)", net_mbb="sum(net_mbb)"))
        .where(f"hand_count >= {min_hands}")
    )
    player_totals = materialize(player_totals)
    leaders = top_per_group(
        player_totals, group_keys, ["net_mbb DESC", "player_id"], top_n, "place"
    )
    return leaders.join(
        player_totals.groupBy(*group_keys).agg(*named_exprs(field_size="count(*)")),
        group_keys,
    ).select(*group_keys, "place", "player_id", "hand_count", "net_mbb", "field_size")


def compute_bankroll_stats(ledger: DataFrame) -> DataFrame:
    """Compute each player's final and peak balance, maximum drawdown and longest losing streak."""
    hands = materialize(
        ledger.select("player_id", *CHRONOLOGICAL_ORDER, "net", "net_mbb")
    )
    scan = (
        OrderedScan.over(hands, ["player_id"], CHRONOLOGICAL_ORDER)
        .add(played=position(), balance=running_sum("net_mbb"))
        .add(
            peak=running_max("greatest(balance, 0)"),
            last_unbeaten=running_max("if(net >= 0, played, 0)"),
        )
    )
    return scan.rows.groupBy("player_id").agg(
        *named_exprs(
            hand_count="count(*)",
            final_mbb="sum(net_mbb)",
            peak_mbb="max(peak)",
            max_drawdown_mbb="max(peak - balance)",
            longest_losing_streak="max(played - last_unbeaten)",
        )
    )


def split_pots(ledger: DataFrame) -> DataFrame:
    """Return one row per main or side pot, with its level, chips, contenders and winners.

    Each distinct stake among non-folded players caps a pot, and the last pot also includes any
    excess staked by folded players. The collected arrays are bounded by the hand's seat count.
    """
    rank_expr = only_if("hand_ranking >= 1", "hand_ranking")
    stake_struct = f"struct(player_id, invested, folded, {rank_expr} AS place)"
    winners = "filter(field, s -> s.place = array_min(field.place))"
    capped_stake = (
        "if(pot_number = array_size(levels) - 1, s.invested, least(s.invested, level))"
    )
    contribution = (
        f"greatest({capped_stake} - coalesce(get(levels, pot_number - 1), 0), 0)"
    )
    return (
        ledger.where("invested > 0")
        .groupBy("hand_id")
        .agg(
            *named_exprs(
                stakes=f"collect_list({stake_struct})",
                levels=f"sort_array(collect_set({only_if('NOT folded', 'invested')}))",
            )
        )
        .selectExpr("*", "posexplode(levels) AS (pot_number, level)")
        .selectExpr(
            "*", "filter(stakes, s -> NOT s.folded AND s.invested >= level) AS field"
        )
        .selectExpr(
            "hand_id",
            "pot_number",
            "level",
            f"aggregate(stakes, 0L, (chips, s) -> chips + {contribution}) AS chips",
            "array_size(field) AS contenders",
            f"sort_array({winners}.player_id) AS winner_ids",
        )
    )


def compute_stack_sizes(actions: DataFrame) -> DataFrame:
    """Compute opening, closing and effective stacks per hand and player.

    The opening stack is taken before the player's first action, the closing stack after their last.
    A player cannot lose more than the largest opposing stack, so only the largest stack is capped.
    """
    sort_key = struct_of(PLAY_ORDER)
    stacks = (
        actions.where(f"{VALID_STREET} AND player_id IS NOT NULL")
        .groupBy("hand_id", "player_id")
        .agg(
            *named_exprs(
                opening=f"min_by(struct(player_chip + bet_chip AS opening_stack, bb), {sort_key})",
                closing_stack=f"max_by(player_chip, {sort_key})",
            )
        )
        .select("hand_id", "player_id", "opening.*", "closing_stack")
    )
    stack_window = "OVER (PARTITION BY hand_id ORDER BY opening_stack DESC NULLS LAST)"
    effective_stack = f"""
        if(row_number() {stack_window} = 1, lead(opening_stack) {stack_window}, opening_stack)"""
    return stacks.select("*", *named_exprs(effective_stack=effective_stack)).selectExpr(
        "* EXCEPT (bb)", f"{only_if('bb > 0', 'effective_stack / bb')} AS effective_bb"
    )
