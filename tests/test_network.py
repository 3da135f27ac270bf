"""Test the graph jobs against pure Python reference implementations."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import permutations
from unittest.mock import patch

import pytest

from handmill.definitions import get_definition_sql
from handmill.network import jobs
from handmill.network.ratings import rank_by_chip_flow
from handmill.network.tables import reconstruct_tables
from handmill.operators.components import label_components
from handmill.session import temporary_settings
from tests.builders import NOON, frame, make_hand
from tests.comparing import collect_sorted_rows, run_sql


def reference_connected_components(nodes, edges) -> dict[int, int]:
    labels = {node: node for node in nodes}
    while mismatched_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in mismatched_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def group_by_hand_id(rows):
    rows_by_hand = defaultdict(list)
    for row in rows:
        rows_by_hand[row["hand_id"]].append(row)
    return rows_by_hand.values()


def expected_chip_flow(ledger: list[dict]) -> list:
    flows = Counter()
    inflow = Counter()
    outflow = Counter()
    for rows in group_by_hand_id(ledger):
        winner = max(rows, key=lambda row: (row["net"], -row["player_id"]))
        for row in rows:
            if winner["net"] > 0 and row["net_mbb"] < 0:
                flows[row["player_id"], winner["player_id"]] -= row["net_mbb"]
                outflow[row["player_id"]] -= row["net_mbb"]
                inflow[winner["player_id"]] -= row["net_mbb"]
    players = sorted({row["player_id"] for row in ledger})
    scores = dict.fromkeys(players, 1 / len(players))
    for _ in range(20):
        dangling_share = sum(
            scores[player] for player in players if not outflow[player]
        ) / len(players)
        contributions = Counter()
        for (loser, winner), mbb in flows.items():
            contributions[winner] += scores[loser] * mbb / outflow[loser]
        scores = {
            p: 0.15 / len(players) + 0.85 * (contributions[p] + dangling_share)
            for p in players
        }
    return [
        (p, inflow[p], outflow[p], pytest.approx(scores[p], rel=1e-10)) for p in players
    ]


def expected_ratings(results: list[dict]) -> list:
    opponents, wins = defaultdict(list), Counter()
    for rows in group_by_hand_id(
        row for row in results if (row["hand_ranking"] or 0) >= 1
    ):
        for player, opponent in permutations(rows, 2):
            if player["hand_ranking"] != opponent["hand_ranking"]:
                opponents[player["player_id"]].append(opponent["player_id"])
                wins[player["player_id"]] += (
                    player["hand_ranking"] < opponent["hand_ranking"]
                )
    ratings = dict.fromkeys(opponents, 1.0)
    for _ in range(20):
        ratings = {
            p: (wins[p] + 1)
            / (
                2 / (ratings[p] + 1)
                + sum(1 / (ratings[p] + ratings[o]) for o in opponent_ids)
            )
            for p, opponent_ids in opponents.items()
        }
    return [
        (p, len(opponents[p]), wins[p], pytest.approx(ratings[p], rel=1e-10))
        for p in sorted(ratings)
    ]


def test_connected_components_of_chain_star_and_sparse_graph_in_small_chunks(spark):
    rng = random.Random(5)
    ids = rng.sample(range(-(2**61), 2**61), 900)
    edges = list(zip(ids[:400], ids[1:400])) + [
        (ids[400], leaf) for leaf in ids[401:700]
    ]
    edges += [tuple(rng.sample(ids[700:], 2)) for _ in range(120)]
    degenerate_edges = [(ids[0], ids[0]), edges[0][::-1], (ids[1], None)]

    edges_df = frame(spark, "a bigint, b bigint", edges + degenerate_edges)
    actual = dict(label_components(edges_df, chunk_edges=40).collect())

    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert {node: expected[component] for node, component in actual.items()} == expected
    assert len(set(actual.values())) == len(set(expected.values()))


@pytest.fixture
def many_partitions(spark):
    """Use far more shuffle partitions than a small graph needs, with AQE coalescing disabled."""
    settings = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with temporary_settings(spark, settings):
        yield


@pytest.mark.parametrize(("chunk_edges", "most_passes"), [(1000, 2), (50, 6)])
def test_small_graph_converges_in_few_passes_with_many_partitions(
    spark, many_partitions, chunk_edges, most_passes
):
    rng = random.Random(7)
    ids = rng.sample(range(-(2**61), 2**61), 220)
    edges = [(ids[i], rng.choice(ids[:i])) for i in range(1, 200)]
    edges += zip(ids[200:210], ids[210:])

    edges_df = frame(spark, "a bigint, b bigint", edges)
    df_class = type(edges_df)
    with patch.object(
        df_class, "mapInArrow", autospec=True, side_effect=df_class.mapInArrow
    ) as map_spy:
        actual = dict(label_components(edges_df, chunk_edges).collect())

    expected = reference_connected_components(ids, edges)
    assert {node: expected[component] for node, component in actual.items()} == expected
    assert len(set(actual.values())) == 11
    assert 2 <= map_spy.call_count <= most_passes


def test_reconstruct_tables_matches_brute_force(spark, sliced):
    rng = random.Random(6)
    hands = []
    for hand_id in range(400):
        start = NOON + timedelta(seconds=10 * rng.randrange(500))
        end = rng.choice(
            [None, *(start + timedelta(seconds=s) for s in (-20, 0, 30, 90))]
        )
        seats = [
            rng.choice([1, 1, 1, 2, -1, None]) for _ in range(rng.choice([0, 3, 3, 4]))
        ]
        hands.append(
            make_hand(hand_id, seats or None, start_timestamp=start, end_timestamp=end)
        )

    def are_consecutive(a, b):
        seats = zip(a["seat_user_ids"] or [], b["seat_user_ids"] or [])
        matching_seats = sum(x == y and x not in (None, -1) for x, y in seats)
        gap = (
            a["end_timestamp"]
            and (b["start_timestamp"] - a["end_timestamp"]).total_seconds()
        )
        return matching_seats >= 2 and gap is not None and 0 <= gap <= 60

    edges = [
        (a["hand_id"], b["hand_id"])
        for a, b in permutations(hands, 2)
        if are_consecutive(a, b)
    ]
    actual = reconstruct_tables(frame(spark, "hands", hands + hands[:50]))
    assert dict(
        collect_sorted_rows(actual, "hand_id", "table_id")
    ) == reference_connected_components(range(400), edges)


def test_chip_flow_rank_matches_reference(spark, small_dir):
    ledger = run_sql(get_definition_sql("hand_ledger"), small_dir).to_pylist()
    assert collect_sorted_rows(
        jobs.chip_flow_rank(spark, small_dir)
    ) == expected_chip_flow(ledger)


def test_chip_flow_rank_with_split_hub_ties_and_dangling_nodes(spark, sliced):
    rng = random.Random(7)
    ledger = [
        {"hand_id": hand_id, "player_id": player, "net": net, "net_mbb": int(net / 2)}
        for hand_id in range(150)
        for player in (0, *rng.sample(range(1, 120), 2))
        for net in [rng.randrange(-4, 4)]
    ]
    schema = "hand_id bigint, player_id bigint, net bigint, net_mbb bigint"
    actual = collect_sorted_rows(rank_by_chip_flow(frame(spark, schema, ledger)))
    assert actual == expected_chip_flow(ledger)
    assert sum(row[3] for row in actual) == pytest.approx(1)


def test_showdown_ratings_match_reference(spark, small_dir):
    results = run_sql(get_definition_sql("distinct_results"), small_dir).to_pylist()
    assert collect_sorted_rows(
        jobs.showdown_strength_ratings(spark, small_dir)
    ) == expected_ratings(results)


def test_showdown_ratings_on_dirty_data_with_split_hubs(spark, rough_dir, sliced):
    results = run_sql(get_definition_sql("distinct_results"), rough_dir).to_pylist()
    assert collect_sorted_rows(
        jobs.showdown_strength_ratings(spark, rough_dir)
    ) == expected_ratings(results)
