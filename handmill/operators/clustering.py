"""k-means for low-dimensional data, initialised to converge in a few iterations.

MLlib's k-means doesn't accept initial centres and runs only once, so it often converges to a poor
local optimum on unevenly distributed data. Here the points are first aggregated onto a coarse grid
whose size is independent of the row count. The best of many restarts on that summary initialises
Lloyd's algorithm, which then runs over all points with one aggregation per iteration.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Row

from handmill.functions.columns import named_exprs

_SUMMARY_CELLS = 8_000
_NUM_RESTARTS = 40
_MAX_ITERATIONS = 30
# Stop when an iteration would reduce the cost by less than this fraction.
_TOLERANCE = 1e-3
# A mean squared distance this small is just floating-point error from averaging.
_DISTANCE_EPSILON = 1e-24


def fit_centres(points: DataFrame, feature_cols: Sequence[str], k: int) -> np.ndarray:
    """Fit `k` centres to points in the unit cube, in ascending order and with no empty clusters.

    Returns fewer only if there are fewer distinct points. `points` is scanned once per iteration.
    """
    num_bins = int(_SUMMARY_CELLS ** (1 / len(feature_cols)))
    cells = _summarise_groups(
        points,
        feature_cols,
        f"array({', '.join(f'int({col} * {num_bins})' for col in feature_cols)})",
    )
    if not cells:
        return np.empty((0, len(feature_cols)))
    centres = _choose_initial_centres(
        np.array([c.mean for c in cells]), np.array([c.size for c in cells]), k
    )

    for _ in range(_MAX_ITERATIONS):
        centres = np.unique(centres, axis=0)
        distance_expr = f"array_min({_squared_distances(feature_cols, centres)})"
        clusters = _summarise_groups(
            points, feature_cols, nearest_centre(feature_cols, centres), distance_expr
        )
        centres = centres[[cluster.key for cluster in clusters]]
        means = np.array([cluster.mean for cluster in clusters])
        sizes = np.array([cluster.size for cluster in clusters])
        cost = sum(cluster.cost for cluster in clusters)
        if cost <= _DISTANCE_EPSILON * sizes.sum():
            break
        if len(centres) < k:
            farthest_point = points.selectExpr(
                f"max_by(array({', '.join(feature_cols)}), {distance_expr})"
            ).first()[0]
            centres = np.vstack([means, farthest_point])
        elif sizes @ np.square(means - centres).sum(axis=1) > _TOLERANCE * cost:
            centres = means
        else:
            break
    return centres


def nearest_centre(feature_cols: Sequence[str], centres: np.ndarray) -> str:
    """Return SQL for the index of each row's nearest centre, which is null if there are no centres."""
    if not len(centres):
        return "int(NULL)"
    distances = _squared_distances(feature_cols, centres)
    return f"int(array_position({distances}, array_min({distances})) - 1)"


def _squared_distances(feature_cols: Sequence[str], centres: np.ndarray) -> str:
    distance_exprs = (
        " + ".join(
            f"pow({col} - {coord}D, 2)" for col, coord in zip(feature_cols, centre)
        )
        for centre in centres
    )
    return f"array({', '.join(distance_exprs)})"


def _summarise_groups(
    points: DataFrame, feature_cols: Sequence[str], key_expr: str, cost_expr: str = "0"
) -> list[Row]:
    """Collect each group's size, mean and total cost. The key must have bounded cardinality."""
    mean_expr = f"array({', '.join(f'avg({col})' for col in feature_cols)})"
    groups = points.groupBy(*named_exprs(key=key_expr))
    return sorted(
        groups.agg(
            *named_exprs(size="count(*)", mean=mean_expr, cost=f"sum({cost_expr})")
        ).collect()
    )


def _choose_initial_centres(
    cells: np.ndarray, weights: np.ndarray, k: int
) -> np.ndarray:
    """Return the lowest-cost centres from several weighted k-means++ runs on the grid summary."""
    if len(cells) <= k:
        return cells
    rng = np.random.default_rng(0)

    def compute_squared_distances(centres: np.ndarray) -> np.ndarray:
        return np.square(cells[:, None] - centres).sum(axis=2)

    def run_kmeans() -> np.ndarray:
        centres = rng.choice(cells, size=1, p=weights / weights.sum())
        while len(centres) < k:
            sampling_weights = weights * compute_squared_distances(centres).min(axis=1)
            centres = np.vstack(
                [
                    centres,
                    rng.choice(cells, p=sampling_weights / sampling_weights.sum()),
                ]
            )
        for _ in range(_MAX_ITERATIONS):
            labels = compute_squared_distances(centres).argmin(axis=1)
            member_weights = weights * (labels == np.unique(labels)[:, None])
            centres, previous_centres = (
                member_weights @ cells / member_weights.sum(axis=1, keepdims=True),
                centres,
            )
            if np.array_equal(centres, previous_centres):
                break
        return centres

    candidates = (run_kmeans() for _ in range(_NUM_RESTARTS))
    return min(
        candidates,
        key=lambda centres: weights @ compute_squared_distances(centres).min(axis=1),
    )
