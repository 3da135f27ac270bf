"""Machine learning jobs over the staged tables in a data directory.

Fitted models are saved to the warehouse at `warehouse_dir`, or to a new one if none is given. The
classifiers train on 80% of hands and hold out the remaining 20% for evaluation.
"""

from pyspark.sql import DataFrame, SparkSession

from handmill.analytics.money import build_ledger
from handmill.codes import ACTION_NAMES
from handmill.learning import predictions, styles
from handmill.learning.automation import detect_automated_accounts
from handmill.learning.collusion import detect_colluding_pairs
from handmill.sources.inputs import read_actions, read_hands, read_results, read_staged
from handmill.storage.scratch import materialize
from handmill.storage.warehouse import LEARNED, Warehouse

HOLDOUT_CONDITION = "(hand_id % 5 = 0)"


def player_style_clusters(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Cluster players into four styles by VPIP, preflop raise rate and aggression."""
    centroids_table = Warehouse(spark, warehouse_dir).table(LEARNED, "style_centres")
    return styles.cluster_styles(read_actions(spark, data_dir), centroids_table)


def similar_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each player's five nearest neighbours by playing style."""
    return styles.find_similar_players(read_actions(spark, data_dir))


def next_action_model(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Train the next-action classifier and score every action in the holdout set."""
    warehouse = Warehouse(spark, warehouse_dir)
    dataset = materialize(
        predictions.build_next_action_dataset(read_actions(spark, data_dir))
    )
    predictions.NEXT_ACTION.fit(dataset.where(f"NOT {HOLDOUT_CONDITION}"), warehouse)
    return predictions.NEXT_ACTION.score(
        dataset.where(HOLDOUT_CONDITION), warehouse
    ).selectExpr(
        "hand_id",
        "phase",
        "action_order",
        "action_name",
        *(
            f"probabilities[{label}] AS p_{name.lower()}"
            for label, name in enumerate(ACTION_NAMES)
        ),
    )


def flop_win_model(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Train a model of win probability at the flop and score the holdout set."""
    warehouse = Warehouse(spark, warehouse_dir)
    dataset = predictions.build_flop_win_dataset(
        read_actions(spark, data_dir), read_results(spark, data_dir)
    )
    labelled_df = materialize(dataset.where("label IS NOT NULL"))
    predictions.FLOP_WIN.fit(labelled_df.where(f"NOT {HOLDOUT_CONDITION}"), warehouse)
    return predictions.FLOP_WIN.score(
        labelled_df.where(HOLDOUT_CONDITION), warehouse
    ).selectExpr("hand_id", "player_id", "label AS won", "probabilities[1] AS p_win")


def hand_reading_model(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Train a model to predict strong starting hands from betting, and score every player."""
    warehouse = Warehouse(spark, warehouse_dir)
    dataset = materialize(
        predictions.build_hand_reading_dataset(
            read_actions(spark, data_dir), read_results(spark, data_dir)
        )
    )
    predictions.HAND_READING.fit(
        dataset.where(f"label IS NOT NULL AND NOT {HOLDOUT_CONDITION}"), warehouse
    )
    return predictions.HAND_READING.score(dataset, warehouse).selectExpr(
        "hand_id",
        "player_id",
        f"{HOLDOUT_CONDITION} AS held_out",
        "label AS is_strong",
        "probabilities[1] AS p_strong",
    )


def automated_play_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag likely bots: accounts with unusually regular timing, active hours and betting."""
    return detect_automated_accounts(
        read_hands(spark, data_dir), read_actions(spark, data_dir)
    )


def collusion_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag pairs with more soft play or chip passing than their baselines explain."""
    hands, actions, results = read_staged(spark, data_dir)
    return detect_colluding_pairs(build_ledger(hands, actions, results), actions)
