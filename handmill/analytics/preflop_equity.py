"""Exact equity of each player in hands that went all-in preflop."""

from math import comb

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from handmill.analytics.showdowns import AT_SHOWDOWN
from handmill.codes import SEATS
from handmill.functions.actions import VALID_STREET
from handmill.functions.cards import DECK_SIZE
from handmill.functions.columns import decode, named_exprs
from handmill.operators.board_counting import SHARES_PER_POT, BoardCounter
from handmill.operators.hand_strength import card_set
from handmill.operators.salting import salted_join
from handmill.session import get_shuffle_partitions
from handmill.shipping import ship_package
from handmill.sources.inputs import deduplicate_results
from handmill.storage.scratch import materialize

_RUNOUT_COUNTS = {
    num_players: comb(DECK_SIZE - 2 * num_players, 5)
    for num_players in range(2, SEATS + 1)
}


def compute_preflop_equity(actions: DataFrame, results: DataFrame) -> DataFrame:
    """Compute wins, ties and equity (mean pot share) over all possible boards, per hand and player.

    Includes only hands with no postflop actions and two to six players at showdown whose cards are
    all known and distinct. Each distinct matchup is evaluated once and joined back to its hands.
    """
    spark = results.sparkSession
    ship_package(spark)
    counter_broadcast = spark.sparkContext.broadcast(BoardCounter(spark))

    @arrow_udf("array<array<bigint>>")
    def count_boards(matchups: pa.Array) -> pa.Array:
        counts = [
            counter_broadcast.value.count(hole_cards).tolist()
            for hole_cards in matchups.to_pylist()
        ]
        return pa.array(counts, pa.list_(pa.list_(pa.int64())))

    hands = materialize(_find_all_in_hands(actions, results))
    # Fix the partition count: AQE would coalesce this small input, but each row is CPU-intensive.
    # Use round-robin partitioning, as a second shuffle on `holes` would be optimized away.
    matchups = (
        hands.select("holes").distinct().repartition(get_shuffle_partitions(spark))
    )
    matchup_outcomes = materialize(
        matchups.withColumn("tallies", count_boards("holes"))
    )
    runout_count = decode("array_size(players)", _RUNOUT_COUNTS)
    return (
        salted_join(hands, matchup_outcomes, ["holes"], ["hand_id"])
        .selectExpr("*", "posexplode(players) AS (place, player_id)")
        .select(
            "hand_id",
            "player_id",
            *named_exprs(
                contenders="array_size(players)",
                run_outs=runout_count,
                wins="int(tallies[place][0])",
                ties="int(tallies[place][1])",
                equity=f"tallies[place][2] / ({SHARES_PER_POT} * {runout_count})",
            ),
        )
    )


def _find_all_in_hands(actions: DataFrame, results: DataFrame) -> DataFrame:
    """Return preflop all-in hands, with `holes` sorted ascending and `players` in matching order."""
    last_phases = (
        actions.where(VALID_STREET)
        .groupBy("hand_id")
        .agg(*named_exprs(last="max(phase)"))
    )
    known_cards_mask = f"if(array_size(hole_cards) = 2, {card_set('hole_cards', 2)}, 0)"
    return (
        deduplicate_results(results.where(AT_SHOWDOWN))
        .groupBy("hand_id")
        .agg(
            *named_exprs(
                field="sort_array(collect_list(struct(sort_array(hole_cards) AS hole, player_id)))",
                cards=f"bit_count(bit_or({known_cards_mask}))",
            )
        )
        .where(
            f"array_size(field) BETWEEN 2 AND {SEATS} AND cards = 2 * array_size(field)"
        )
        .join(last_phases.where("last = 0"), "hand_id", "left_semi")
        .selectExpr("hand_id", "field.hole AS holes", "field.player_id AS players")
    )
