"""Opponent-adjusted player ratings."""

from pyspark.sql import DataFrame

from handmill.analytics.showdowns import AT_SHOWDOWN
from handmill.functions.columns import flag, named_exprs, only_if
from handmill.network.meetings import explode_seat_pairs
from handmill.operators.propagation import Graph, iterate
from handmill.sources.inputs import deduplicate_results
from handmill.storage.scratch import materialize

ITERATIONS = 20
DAMPING = 0.85

# Virtual node in the chip flow graph. This ID marks empty seats, so it can't collide with a player.
_TELEPORT_NODE = -1


def rank_by_chip_flow(ledger: DataFrame, iterations: int = ITERATIONS) -> DataFrame:
    """Compute each player's chip inflow, outflow and PageRank in the chip flow graph.

    Each loss in a hand flows to that hand's biggest winner. The scores of players with no losses
    (dangling nodes) are redistributed uniformly, and all scores sum to 1.
    """
    net_desc_window = "OVER (PARTITION BY hand_id ORDER BY net DESC, player_id)"
    winner_expr = f"first({only_if('net > 0', 'player_id')}) {net_desc_window}"
    # Rows with a null target aren't edges; they only keep their players in the output.
    flows = materialize(
        ledger.selectExpr(
            "player_id AS source",
            f"{only_if('net_mbb < 0', winner_expr)} AS target",
            "*",
        )
        .groupBy("source", "target")
        .agg(*named_exprs(mbb="sum(if(target IS NULL, 0, -net_mbb))"))
    )
    players = materialize(
        flows.selectExpr(
            "stack(2, source, 0L, mbb, target, mbb, 0L) AS (player_id, won, lost)"
        )
        .where("player_id IS NOT NULL")
        .groupBy("player_id")
        .agg(*named_exprs(inflow_mbb="sum(won)", outflow_mbb="sum(lost)"))
    )
    scores = _page_rank(flows, players, iterations)
    return players.join(scores.toDF("player_id", "score"), "player_id")


def _page_rank(flows: DataFrame, players: DataFrame, iterations: int) -> DataFrame:
    """Compute PageRank as a sum over edges, without collecting a total between iterations.

    A teleport node with an edge to every player holds the rank to be distributed uniformly. Rank
    sent to a dangling node (a player with no losses) is redistributed in the next iteration, so it
    is also credited to the teleport node.
    """
    num_players, num_dangling = players.selectExpr(
        "greatest(count(*), 1)", "count_if(outflow_mbb = 0)"
    ).first()
    teleport_node = players.sparkSession.range(
        _TELEPORT_NODE, _TELEPORT_NODE + 1, numPartitions=1
    )

    flow_edges = (
        flows.where("target IS NOT NULL")
        .join(players.withColumnRenamed("player_id", "source"), "source")
        .selectExpr("source", "target", f"{DAMPING}D * mbb / outflow_mbb AS share")
    )
    edges_from_teleport = players.selectExpr(
        f"{_TELEPORT_NODE}L", "player_id", f"1D / {num_players}"
    )
    edges_to_players = flow_edges.union(edges_from_teleport)
    dangling_nodes = players.where("outflow_mbb = 0").selectExpr("player_id AS target")
    edges_to_teleport = edges_to_players.join(
        dangling_nodes, "target", "left_semi"
    ).selectExpr("source", f"{_TELEPORT_NODE}L", f"{DAMPING}D * share")
    # A zero-weight self-loop retains the teleport node even if it has no other incoming edges.
    graph = Graph(
        edges_to_players.union(edges_to_teleport).union(
            teleport_node.selectExpr("id", "id", "0D")
        )
    )

    def update_scores(scores: DataFrame) -> DataFrame:
        score_expr = f"sum(source_value * share) + if(target = {_TELEPORT_NODE}, 1 - {DAMPING}D, 0)"
        return (
            graph.send(scores)
            .groupBy(*named_exprs(node="target"))
            .agg(*named_exprs(value=score_expr))
        )

    initial_teleport_score = 1 - DAMPING + DAMPING * num_dangling / num_players
    initial_scores = players.selectExpr(
        "player_id AS node", f"1D / {num_players} AS value"
    )
    return iterate(
        initial_scores.union(
            teleport_node.selectExpr("id", f"{initial_teleport_score}D")
        ),
        update_scores,
        iterations,
    )


def rate_showdown_strength(
    results: DataFrame, iterations: int = ITERATIONS
) -> DataFrame:
    """Compute each player's pairwise showdown count, wins and Bradley-Terry hand strength rating.

    A prior of one win and one loss against an opponent of strength 1 keeps every rating positive
    and finite. (D. Hunter, "MM algorithms for generalized Bradley-Terry models", 2004.)
    """
    showdowns = (
        deduplicate_results(results.where(AT_SHOWDOWN))
        .groupBy("hand_id")
        .agg(
            *named_exprs(
                best_first="sort_array(collect_list(struct(hand_ranking, player_id)))"
            )
        )
    )
    graph = Graph(
        explode_seat_pairs(showdowns, "best_first")
        .where("a.hand_ranking < b.hand_ranking")
        .selectExpr("stack(2, a, b, b, a) AS (own, other)")
        .groupBy(*named_exprs(source="other.player_id", target="own.player_id"))
        .agg(
            *named_exprs(
                duels="count(*)",
                wins=f"sum({flag('own.hand_ranking < other.hand_ranking')})",
            )
        )
    )
    player_stats = graph.edges.groupBy(*named_exprs(player_id="target")).agg(
        *named_exprs(duels="sum(duels)", wins="sum(wins)")
    )

    def update_ratings(ratings: DataFrame) -> DataFrame:
        denominator = (
            "2 / (max(target_value) + 1) + sum(duels / (target_value + source_value))"
        )
        agg_exprs = named_exprs(value=f"(sum(wins) + 1) / ({denominator})")
        return (
            graph.exchange(ratings).groupBy(*named_exprs(node="target")).agg(*agg_exprs)
        )

    ratings = iterate(
        player_stats.selectExpr("player_id AS node", "1D AS value"),
        update_ratings,
        iterations,
    )
    return player_stats.join(ratings.toDF("player_id", "rating"), "player_id")
