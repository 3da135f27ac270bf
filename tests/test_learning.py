"""Test k-NN against brute force, clustering against the optimum, and models on held-out hands."""

import math
import random
from collections import Counter
from itertools import product

import numpy as np
import pytest

from handmill.codes import ACTION_NAMES
from handmill.learning import jobs, predictions
from handmill.operators.clustering import fit_centres, nearest_centre
from handmill.operators.nearest import nearest_neighbours
from handmill.sources.inputs import read_actions, read_results
from handmill.storage.warehouse import LEARNED, Warehouse
from tests.builders import parse_betting_script, frame
from tests.comparing import collect_sorted_rows, run_sql

PROFILES_SQL = """
    SELECT player_id, 1000 * sum(raised) // count(*), 1000 * sum(entered) // count(*),
           1000 * sum(pushes) // greatest(sum(pushes + calls), 1)
    FROM (SELECT player_id, max(if(phase = 0 AND push, 1, 0)) AS raised,
                 max(if(phase = 0 AND (push OR action_name = 'CALL'), 1, 0)) AS entered,
                 count(*) FILTER (push) AS pushes, count(*) FILTER (action_name = 'CALL') AS calls
          FROM (SELECT *, action_name IN ('BET', 'RAISE', 'ALL_IN') AS push FROM player_actions)
          WHERE player_id IS NOT NULL GROUP BY hand_id, player_id)
    GROUP BY player_id HAVING count(*) >= 10
"""


def find_five_nearest_neighbours(points: list[tuple]) -> list[tuple]:
    matrix = np.array(sorted(points), dtype=np.int64)
    neighbours = []
    for point in matrix:
        distances = np.square(matrix[:, 1:] - point[1:]).sum(axis=1)
        nearest = [
            i
            for i in np.lexsort((matrix[:, 0], distances))[:6]
            if matrix[i, 0] != point[0]
        ]
        neighbours += [
            (point[0], n + 1, matrix[i, 0], distances[i])
            for n, i in enumerate(nearest[:5])
        ]
    return neighbours


def cost(points: np.ndarray, clusters: np.ndarray) -> float:
    return sum(
        points[clusters == c].var(axis=0).sum() * sum(clusters == c)
        for c in set(clusters)
    )


def compute_log_losses(labels: list, label_probs: list[float]) -> tuple[float, float]:
    """Return the log losses of the model and of the best constant baseline."""
    priors = [count / len(labels) for count in Counter(labels).values()]
    return -np.log(label_probs).mean(), -sum(
        prior * math.log(prior) for prior in priors
    )


@pytest.mark.parametrize("count", [1, 4, 1500])
def test_nearest_neighbours_with_duplicates_dense_cluster_and_outliers(spark, count):
    rng = random.Random(8)
    coordinates = [(0, 0, 0), (1000, 1000, 1000), (0, 1000, 0)] + [
        (511, 512, 511)
    ] * 500
    coordinates += [[rng.randrange(505, 520) for _ in "xyz"] for _ in range(700)]
    coordinates += [[rng.randrange(300, 1001) for _ in "xyz"] for _ in range(300)]
    points = [
        (i, *xyz) for i, xyz in zip(rng.sample(range(10**10), count), coordinates)
    ]

    actual = nearest_neighbours(
        frame(spark, "id long, x int, y int, z int", points), "id", "xyz", 5
    )
    assert collect_sorted_rows(actual) == find_five_nearest_neighbours(points)


def test_similar_players_match_brute_force(spark, medium_dir):
    profiles = [
        tuple(map(int, row.values()))
        for row in run_sql(PROFILES_SQL, medium_dir).to_pylist()
    ]
    assert collect_sorted_rows(
        jobs.similar_players(spark, medium_dir)
    ) == find_five_nearest_neighbours(profiles)


@pytest.mark.parametrize(
    "points",
    [
        np.random.default_rng(9).random((8, 2)),
        np.array([[0.5, 0.5]] * 4 + [[0.501, 0.5], [0.5, 0.503], [0.51, 0.51]]),
        np.array([[0.1, 0.7]] * 3 + [[1.0, 0.0]]),
    ],
    ids=["scattered", "all in one cell", "two different points"],
)
def test_clustering_cost_is_near_optimal(spark, points):
    points_df = frame(spark, "x double, y double", map(tuple, points))
    centres = fit_centres(points_df, "xy", 4)
    assigned = np.array(
        points_df.selectExpr("*", nearest_centre("xy", centres)).collect()
    )

    min_cost = min(
        cost(points, np.array((0, *c)))
        for c in product(range(4), repeat=len(points) - 1)
    )
    assert cost(assigned[:, :2], assigned[:, 2]) <= 1.05 * min_cost + 1e-15
    assert set(assigned[:, 2]) == set(range(min(4, len(np.unique(points, axis=0)))))


def test_players_are_assigned_to_nearest_stored_centre(spark, medium_dir, warehouse):
    players = jobs.player_style_clusters(spark, medium_dir, warehouse.root).drop(
        "player_id"
    )
    points, clusters = np.hsplit(np.array(players.collect()), [3])
    centres = np.array(
        collect_sorted_rows(warehouse.table(LEARNED, "style_centres").read())
    )[:, 1:]

    distances = np.square(points[:, None] - centres).sum(axis=2)
    assert np.array_equal(distances.argmin(axis=1), clusters[:, 0])
    assert len(centres) == 4 and distances.min(axis=1).sum() < 1.01 * cost(
        points, clusters[:, 0]
    )


def test_next_action_model_beats_baseline_and_stored_model_scores_new_hands(
    spark, small_dir, warehouse
):
    held_out = jobs.next_action_model(spark, small_dir, warehouse.root).collect()
    labels = [row.action_name for row in held_out]
    loss, baseline_loss = compute_log_losses(
        labels, [row[f"p_{row.action_name.lower()}"] for row in held_out]
    )
    assert loss < 0.7 * baseline_loss
    assert all(
        row.hand_id % 5 == 0 and sum(row[4:]) == pytest.approx(1) for row in held_out
    )

    unseen_actions = frame(
        spark,
        "player_actions",
        parse_betting_script(1, "1 CALL 100 / 1 BET 100, 2 CALL 100"),
    )
    scored = predictions.NEXT_ACTION.score(
        predictions.build_next_action_dataset(unseen_actions),
        Warehouse(spark, warehouse.root),
    )
    probs_facing_bet = dict(
        zip(ACTION_NAMES, scored.where("player_id = 2").first().probabilities)
    )
    assert probs_facing_bet["CHECK"] < 0.05 < probs_facing_bet["CALL"]


def test_flop_win_model_beats_constant_baseline(spark, medium_dir):
    rows = jobs.flop_win_model(spark, medium_dir).collect()
    label_probs = [row.p_win if row.won else 1 - row.p_win for row in rows]
    loss, baseline_loss = compute_log_losses([row.won for row in rows], label_probs)
    assert len(rows) > 2000 and loss < baseline_loss


def test_hand_reading_model_beats_constant_baseline(spark, medium_dir):
    rows = jobs.hand_reading_model(spark, medium_dir).collect()
    assert all(0 < row.p_strong < 1 for row in rows)
    rows = [row for row in rows if row.held_out and row.is_strong is not None]
    label_probs = [row.p_strong if row.is_strong else 1 - row.p_strong for row in rows]
    loss, baseline_loss = compute_log_losses(
        [row.is_strong for row in rows], label_probs
    )
    assert len(rows) > 1000 and loss < baseline_loss


def test_next_action_features_do_not_leak_current_or_future_actions(spark, tiny_dir):
    actions = read_actions(spark, tiny_dir)
    is_prior_action = "phase = 0 OR phase = 1 AND action_order < 2"
    perturbed_actions = actions.selectExpr(
        "* EXCEPT (action_name, bet_chip, pot, player_chip)",
        f"if({is_prior_action} OR action_name IS NULL, action_name, 'RAISE') AS action_name",
        *(
            f"if({is_prior_action}, {column}, 77) AS {column}"
            for column in ("bet_chip", "pot", "player_chip")
        ),
    )

    def collect_second_flop_action_features(df):
        features = predictions.build_next_action_dataset(df).drop(
            "action_name", "label"
        )
        return collect_sorted_rows(
            features.where("phase = 1 AND action_order = 2"), *sorted(features.columns)
        )

    assert (
        collect_second_flop_action_features(actions)
        == collect_second_flop_action_features(perturbed_actions)
        != []
    )


def test_flop_win_features_do_not_leak_postflop_actions_or_results(spark, tiny_dir):
    actions = read_actions(spark, tiny_dir)
    results = read_results(spark, tiny_dir)
    perturbed_actions = actions.where("phase <= 1").selectExpr(
        "* EXCEPT (action_name)", "if(phase = 0, action_name, 'RAISE') AS action_name"
    )
    actual = predictions.build_flop_win_dataset(
        perturbed_actions, results.where("false")
    ).drop("label")
    assert collect_sorted_rows(actual) == collect_sorted_rows(
        predictions.build_flop_win_dataset(actions, results).drop("label")
    )


@pytest.mark.parametrize(
    "job", [jobs.next_action_model, jobs.flop_win_model, jobs.hand_reading_model]
)
def test_models_return_valid_probabilities_on_dirty_data(spark, rough_dir, job):
    scored = job(spark, rough_dir)
    prob_rows = scored.select(
        *(name for name in scored.columns if name.startswith("p_"))
    ).collect()
    assert prob_rows and all(0 <= prob <= 1 for row in prob_rows for prob in row)
