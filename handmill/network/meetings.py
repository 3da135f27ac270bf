"""Player co-occurrence: head-to-head records and communities.

Pairs are generated within each row's seat array, which avoids a self-join on players. A six-seat
hand yields at most fifteen pairs, and the counts are partially aggregated before the shuffle.
"""

from pyspark.sql import DataFrame

from handmill.analytics.showdowns import AT_SHOWDOWN
from handmill.analytics.sketches import count_hands_by_lineup
from handmill.functions.columns import named_exprs
from handmill.functions.seats import seated_players
from handmill.operators.components import label_components
from handmill.operators.salting import with_group_totals
from handmill.sources.inputs import deduplicate_hands, deduplicate_results
from handmill.storage.scratch import materialize

# Minimum number of shared hands for two players to count as regular opponents.
MIN_SHARED_HANDS = 10


def explode_seat_pairs(df: DataFrame, seats_col: str) -> DataFrame:
    """Explode a seat array into one row per pair of elements `a` and `b`, where `a` comes first."""
    return (
        df.selectExpr("*", f"posexplode({seats_col}) AS (_seat, a)")
        .selectExpr(
            "*", f"explode(slice({seats_col}, _seat + 2, array_size({seats_col}))) AS b"
        )
        .drop("_seat")
    )


def compute_head_to_head(
    hands: DataFrame, results: DataFrame, min_shared_hands: int = MIN_SHARED_HANDS
) -> DataFrame:
    """Compute hand and day counts, last hand time and showdown wins per pair of regular opponents."""
    seat_expr = "struct(player_id AS id, hand_ranking AS place)"
    hand_seats = (
        deduplicate_hands(hands)
        .selectExpr("*", f"explode({seated_players('seat_user_ids')}) AS player_id")
        .join(
            deduplicate_results(results.where(AT_SHOWDOWN)),
            ["hand_id", "player_id"],
            "left",
        )
        .groupBy("hand_id", "start_timestamp")
        .agg(*named_exprs(seats=f"sort_array(collect_list({seat_expr}))"))
    )
    return (
        explode_seat_pairs(hand_seats, "seats")
        .groupBy(*named_exprs(player_a="a.id", player_b="b.id"))
        .agg(
            *named_exprs(
                hand_count="count(*)",
                days="count(DISTINCT date(start_timestamp))",
                last_met="max(start_timestamp)",
                showdowns="count(a.place, b.place)",
                a_wins="count_if(a.place < b.place)",
                b_wins="count_if(a.place > b.place)",
            )
        )
        .where(f"hand_count >= {min_shared_hands}")
    )


def find_player_communities(
    hands: DataFrame, min_shared_hands: int = MIN_SHARED_HANDS
) -> DataFrame:
    """Return each player's degree and connected component in the graph of regular opponents."""
    lineups = materialize(count_hands_by_lineup(hands))
    edges = materialize(
        explode_seat_pairs(lineups, "players")
        .groupBy("a", "b")
        .agg(*named_exprs(meetings="sum(hand_count)"))
        .where(f"meetings >= {min_shared_hands}")
    )
    components = materialize(
        label_components(edges).withColumnRenamed("node", "player_id")
    )
    communities = with_group_totals(
        components,
        ["component"],
        ["player_id"],
        least_id=("min", "player_id"),
        size=("sum", "1"),
    )
    player_degrees = (
        lineups.selectExpr("explode(players) AS player_id", "0 AS partners")
        .union(edges.selectExpr("explode(array(a, b))", "1"))
        .groupBy("player_id")
        .agg(*named_exprs(partners="sum(partners)"))
    )
    return player_degrees.join(communities, "player_id", "left").selectExpr(
        "player_id",
        "coalesce(least_id, player_id) AS circle_id",
        "coalesce(size, 1) AS circle_size",
        "partners",
    )
