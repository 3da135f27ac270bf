"""Showdown analytics: hand evaluation, all-in equity and starting-hand statistics."""

from pyspark.sql import DataFrame

from handmill.functions.cards import DECK_SIZE, StartingHand
from handmill.functions.columns import named_exprs, only_if
from handmill.operators.hand_strength import (
    RankType,
    card_bit,
    card_set,
    rank_type_of,
    ranks_text,
    with_strength,
)
from handmill.session import get_shuffle_partitions
from handmill.sources.inputs import deduplicate_hands, deduplicate_results

AT_SHOWDOWN = "hand_ranking >= 1"

_BOARD_CARDS = card_set("community_cards", 5)
_HOLE_CARDS = card_set("hole_cards", 2)


def evaluate_showdowns(hands: DataFrame, results: DataFrame) -> DataFrame:
    """Evaluate and rank the best five-card hand of each player who showed two cards on a full board.

    `mismatch` flags rows where the reported rank type differs from the computed one.
    """
    boards = hands.where("array_size(community_cards) = 5").select(
        "hand_id", *named_exprs(board=_BOARD_CARDS)
    )
    shown_cards = results.where("array_size(hole_cards) = 2").select(
        "hand_id", "player_id", "rank_type", *named_exprs(hole=_HOLE_CARDS)
    )
    seven_card_hands = deduplicate_results(shown_cards).join(
        deduplicate_hands(boards), "hand_id"
    )
    evaluated = with_strength(
        seven_card_hands.where("bit_count(hole | board) = 7"),
        "hole | board",
        "strength",
    )
    computed_rank_type = rank_type_of("strength")
    is_valid_rank_type = (
        f"rank_type BETWEEN {RankType.ROYAL_FLUSH} AND {RankType.HIGH_CARD}"
    )
    return evaluated.select(
        "hand_id",
        "player_id",
        *named_exprs(
            computed_rank_type=computed_rank_type,
            best_ranks=ranks_text("strength"),
            place="rank() OVER (PARTITION BY hand_id ORDER BY strength DESC)",
            mismatch=f"({is_valid_rank_type} AND rank_type <> {computed_rank_type}) IS TRUE",
        ),
    )


def compute_equity(hands: DataFrame, results: DataFrame) -> DataFrame:
    """Compute both players' exact equity in heads-up showdowns with an incomplete board.

    All runouts of a hand are enumerated and aggregated within one task's generated code, so only
    one row per hand is shuffled.
    """
    matchups = _find_heads_up_matchups(hands, results)
    # Fix the partition count: AQE would coalesce this small input, but a row can yield ~1,000 runouts.
    repartitioned = matchups.repartition(
        get_shuffle_partitions(hands.sparkSession), "hand_id"
    )
    runouts = (
        repartitioned.selectExpr(
            "*",
            f"explode(if(dealt = 3, sequence(0, {DECK_SIZE - 2}), array(-1))) AS turn",
        )
        .selectExpr("*", f"explode(sequence(turn + 1, {DECK_SIZE - 1})) AS river")
        .selectExpr("*", f"{card_bit('turn')} | {card_bit('river')} AS drawn")
        .where("drawn & (board | hole_a | hole_b) = 0")
    )
    evaluated = with_strength(runouts, "board | drawn | hole_a", "strength_a")
    evaluated = with_strength(evaluated, "board | drawn | hole_b", "strength_b")
    outcome_counts = evaluated.groupBy("hand_id", "player_a", "player_b").agg(
        *named_exprs(
            run_outs="int(count(*))",
            wins_a="int(count_if(strength_a > strength_b))",
            wins_b="int(count_if(strength_a < strength_b))",
        )
    )
    player_outcomes = outcome_counts.selectExpr(
        "hand_id",
        "stack(2, player_a, wins_a, player_b, wins_b) AS (player_id, wins)",
        "run_outs",
        "run_outs - wins_a - wins_b AS ties",
    )
    return player_outcomes.selectExpr(
        "hand_id",
        "player_id",
        "run_outs",
        "wins",
        "ties",
        "(wins + ties / 2) / run_outs AS equity",
    )


def compute_all_in_luck(
    equity: DataFrame, ledger: DataFrame, actions: DataFrame
) -> DataFrame:
    """Compute each player's expected and actual all-in winnings, and the difference between them.

    A hand is included if either of its two showdown players was all-in. Equity applies only to the
    contested pot: the sum of all contributions, including those of folded players, each capped at
    the smaller of the two stakes. Any excess goes to the deeper-stacked player regardless of the
    outcome. Amounts are net, in thousandths of a big blind.
    """
    join_keys = ["hand_id", "player_id"]
    hand_window = "OVER (PARTITION BY hand_id)"
    all_ins = (
        actions.where("action_name = 'ALL_IN'")
        .groupBy(*join_keys)
        .agg(*named_exprs(all_in="true"))
    )

    def aggregate_contenders(agg_func: str, value: str) -> str:
        return f"{agg_func}({only_if('equity IS NOT NULL', value)}) {hand_window}"

    stakes = (
        ledger.join(equity.join(all_ins, join_keys, "left"), join_keys, "left")
        .select(
            "*",
            *named_exprs(
                counts=f"count(equity) {hand_window} = 2 AND count(all_in) {hand_window} > 0",
                matched=aggregate_contenders("min", "invested"),
                best=aggregate_contenders("min", "hand_ranking"),
                worst=aggregate_contenders("max", "hand_ranking"),
            ),
        )
        .select(
            "*",
            *named_exprs(
                pot_mbb=f"sum(greatest(least(invested, matched), 0)) {hand_window} * 1000 / bb",
                won_share="CASE WHEN best = worst THEN 0.5D ELSE int(hand_ranking = best) END",
            ),
        )
    )
    luck_expr = "sum(pot_mbb * (won_share - equity))"
    return (
        stakes.where("counts AND equity IS NOT NULL")
        .groupBy("player_id")
        .agg(
            *named_exprs(
                all_ins="count(*)",
                avg_equity="avg(equity)",
                expected_mbb=f"sum(net_mbb) - {luck_expr}",
                actual_mbb="double(sum(net_mbb))",
                luck_mbb=luck_expr,
            )
        )
    )


def _find_heads_up_matchups(hands: DataFrame, results: DataFrame) -> DataFrame:
    """Return two-player showdowns with three or four board cards and all cards known."""
    boards = hands.where("array_size(community_cards) IN (3, 4)").select(
        "hand_id", *named_exprs(board=_BOARD_CARDS, dealt="array_size(community_cards)")
    )
    contenders = results.where(AT_SHOWDOWN).select(
        "hand_id",
        "player_id",
        *named_exprs(hole=f"if(array_size(hole_cards) = 2, {_HOLE_CARDS}, 0)"),
    )
    contenders_by_hand = deduplicate_results(contenders).groupBy("hand_id")
    return (
        contenders_by_hand.agg(
            *named_exprs(
                players="count(*)",
                player_a="min(player_id)",
                player_b="max(player_id)",
                hole_a="min_by(hole, player_id)",
                hole_b="max_by(hole, player_id)",
            )
        )
        .join(deduplicate_hands(boards), "hand_id")
        .where("players = 2 AND bit_count(board | hole_a | hole_b) = dealt + 4")
    )


def compute_starting_hand_stats(results: DataFrame) -> DataFrame:
    """Aggregate contested showdown results for each of the 169 starting hands."""
    starting_hand = StartingHand("hole_cards")
    contested = (
        deduplicate_results(results.where(AT_SHOWDOWN))
        .selectExpr(
            "*",
            "count(*) OVER (PARTITION BY hand_id) AS contenders",
            "count_if(hand_ranking = 1) OVER (PARTITION BY hand_id) AS winners",
        )
        .where(f"contenders >= 2 AND {starting_hand.is_known}")
    )
    return contested.groupBy(
        *named_exprs(
            hand_str=starting_hand.notation, hand_category=starting_hand.category
        )
    ).agg(
        *named_exprs(
            showdowns="count(*)",
            players="count(DISTINCT player_id)",
            wins="count_if(hand_ranking = 1)",
            chops="count_if(hand_ranking = 1 AND winners > 1)",
            win_rate="count_if(hand_ranking = 1) / count(*)",
        )
    )
