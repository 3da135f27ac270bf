"""Playing style features (VPIP, PFR and aggression), clustering and similarity search."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from handmill.analytics.aggression import aggregate_player_hands
from handmill.functions.actions import AGGRESSIVE, PREFLOP, VOLUNTARY
from handmill.functions.arithmetic import ratio
from handmill.functions.columns import any_flag, named_exprs
from handmill.models.mart import MIN_HANDS
from handmill.operators.clustering import fit_centres, nearest_centre
from handmill.operators.nearest import nearest_neighbours
from handmill.storage.scratch import materialize
from handmill.storage.table import Table

# Maps each feature to its (numerator, denominator) columns from `compute_style_counts`.
STYLE_FEATURES = {
    "vpip": ("entered", "hands"),
    "pfr": ("raised", "hands"),
    "aggression": ("aggressive_actions", "paying_actions"),
}


def compute_style_counts(actions: DataFrame, min_hands: int = MIN_HANDS) -> DataFrame:
    """Compute the counts used by `STYLE_FEATURES` for players with at least `min_hands` hands."""
    counts = aggregate_player_hands(
        actions,
        hands=any_flag("true"),
        entered=any_flag(f"{PREFLOP} AND {VOLUNTARY}"),
        raised=any_flag(f"{PREFLOP} AND {AGGRESSIVE}"),
        aggressive_actions=f"count_if({AGGRESSIVE})",
        paying_actions=f"count_if({VOLUNTARY})",
    )
    return counts.where(f"hands >= {min_hands}")


def cluster_styles(
    actions: DataFrame, centroids_table: Table, num_clusters: int = 4
) -> DataFrame:
    """Return each player's features and cluster (numbered tight to loose); save the centroids."""
    feature_cols = list(STYLE_FEATURES)
    features_df = materialize(
        compute_style_counts(actions).select(
            "player_id",
            *named_exprs(
                **{name: ratio(*operands) for name, operands in STYLE_FEATURES.items()}
            ),
        )
    )
    centroids = fit_centres(features_df, feature_cols, num_clusters)
    arrow_table = pa.table(
        [np.arange(len(centroids), dtype=np.int32), *centroids.T],
        ["cluster", *feature_cols],
    )
    centroids_table.replace(
        actions.sparkSession.createDataFrame(arrow_table).coalesce(1)
    )
    return features_df.select(
        "*", *named_exprs(cluster=nearest_centre(feature_cols, centroids))
    )


def find_similar_players(actions: DataFrame, k: int = 5) -> DataFrame:
    """Find each player's `k` nearest neighbours, with features quantised to integer thousandths."""
    scaled_features = {
        name: f"int(1000 * {numerator} div greatest({denominator}, 1))"
        for name, (numerator, denominator) in STYLE_FEATURES.items()
    }
    features_df = compute_style_counts(actions).select(
        "player_id", *named_exprs(**scaled_features)
    )
    return nearest_neighbours(features_df, "player_id", list(STYLE_FEATURES), k)
