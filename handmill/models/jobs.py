"""Jobs that each build one model from a data directory.

Jobs named after a table overwrite it in the warehouse at `warehouse_dir` (a new one if none is
given) and return its stored rows. The others return the building blocks of those tables.
"""

from pyspark.sql import DataFrame, SparkSession

from handmill.models import hands, mart, player_hands, staging, streets
from handmill.session import run_concurrently
from handmill.sources.inputs import (
    read_actions,
    read_events,
    read_hands,
    read_results,
    read_staged,
)
from handmill.storage.warehouse import INTERMEDIATE, MART, STAGING, Warehouse


def stg_hand_events(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Segment each log into hands, drop those with a long gap, and label events with their hand."""
    df = staging.stage_hand_events(read_events(spark, data_dir))
    return Warehouse(spark, warehouse_dir).table(STAGING, "stg_hand_events").replace(df)


def stg_hands(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage one row per dealt hand, with its timestamps, game type, seats, blinds and board."""
    df = staging.stage_hands(
        staging.select_staging_inputs(read_events(spark, data_dir), hands=True)
    )
    stored_df = Warehouse(spark, warehouse_dir).table(STAGING, "stg_hands").replace(df)
    return stored_df.drop(*staging.LINEAGE_COLUMNS)


def stg_player_actions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage one row per action, with its name, corrected street, order and player."""
    events = staging.select_staging_inputs(read_events(spark, data_dir), actions=True)
    df = staging.stage_player_actions(events)
    return (
        Warehouse(spark, warehouse_dir).table(STAGING, "stg_player_actions").replace(df)
    )


def stg_hand_results(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage one row per result event and player, with shown cards formatted as text."""
    df = staging.stage_hand_results(read_events(spark, data_dir))
    stored_df = (
        Warehouse(spark, warehouse_dir).table(STAGING, "stg_hand_results").replace(df)
    )
    return stored_df.drop(*staging.LINEAGE_COLUMNS)


def int_hand_streets(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Summarise each street of each hand in the event log."""
    events = staging.select_staging_inputs(read_events(spark, data_dir), actions=True)
    df = streets.summarise_streets(events, staging.stage_player_actions(events))
    return (
        Warehouse(spark, warehouse_dir)
        .table(INTERMEDIATE, "int_hand_streets")
        .replace(df)
    )


def int_player_actions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Flag VPIP, preflop raises, three-bets and continuation bets per player and street."""
    df = streets.flag_player_streets(read_actions(spark, data_dir))
    return (
        Warehouse(spark, warehouse_dir)
        .table(INTERMEDIATE, "int_player_actions")
        .replace(df)
    )


def int_player_hands(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Summarise each player's hand: position, hole cards, stacks, flags and outcome."""
    df = player_hands.describe_player_hands(*read_staged(spark, data_dir))
    return (
        Warehouse(spark, warehouse_dir)
        .table(INTERMEDIATE, "int_player_hands")
        .replace(df)
    )


def int_hands(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Summarise each hand: board, final pot, active players, winners and streets played."""
    df = hands.summarise_hands(*read_staged(spark, data_dir))
    return Warehouse(spark, warehouse_dir).table(INTERMEDIATE, "int_hands").replace(df)


def mart_player_stats(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the two per-player tables, then compute statistics for players with enough hands."""
    warehouse = Warehouse(spark, warehouse_dir)
    per_street, per_hand = run_concurrently(
        spark,
        [
            lambda: int_player_actions(spark, data_dir, warehouse.root),
            lambda: int_player_hands(spark, data_dir, warehouse.root),
        ],
    )
    counts = mart.aggregate_player_stats(
        read_hands(spark, data_dir), per_street, per_hand
    )
    return warehouse.table(MART, "mart_player_stats").replace(
        mart.compute_player_ratios(counts)
    )


def player_stat_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the counts underlying the player statistics, with no minimum number of hands."""
    staged_hands, actions, results = read_staged(spark, data_dir)
    per_hand = player_hands.describe_player_hands(staged_hands, actions, results)
    return mart.aggregate_player_stats(
        staged_hands, streets.flag_player_streets(actions), per_hand
    )


def action_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each action's stack-to-pot ratio, size in big blinds and category."""
    return streets.compute_action_metrics(read_actions(spark, data_dir))


def hole_card_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each player's shown cards as text and classify the starting hand."""
    return player_hands.classify_hole_cards(read_results(spark, data_dir))


def seat_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a table position to every player who acts in a hand."""
    return player_hands.assign_positions(
        read_hands(spark, data_dir), read_actions(spark, data_dir)
    )


def player_hand_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each player's actions in a hand into flags, stacks and investment."""
    return player_hands.aggregate_player_actions(read_actions(spark, data_dir))
