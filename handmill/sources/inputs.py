"""Read the five Parquet tables in a data directory with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from handmill.sources.schema import PAYLOAD_SCHEMA

SCHEMAS = {
    "api_events": f"event_id bigint, capture_id bigint, loaded_at timestamp_ntz, {PAYLOAD_SCHEMA}",
    "event_files": """
        file_id bigint, capture_id bigint, file_path string, uploaded_at timestamp_ntz,
        file_text string""",
    "hands": """
        hand_id bigint, start_timestamp timestamp_ntz, end_timestamp timestamp_ntz,
        game_type string, community_cards array<bigint>, seat_user_ids array<bigint>,
        button_seat bigint, sb_seat bigint, bb_seat bigint, sb bigint, bb bigint, ante bigint,
        current_blind_lv bigint""",
    "player_actions": """
        hand_id bigint, event_timestamp timestamp_ntz, phase bigint, action_order bigint,
        player_id bigint, action_name string, bet_chip bigint, pot bigint, player_chip bigint,
        seat_index bigint, bb bigint""",
    "hand_results": """
        hand_id bigint, player_id bigint, hole_cards array<bigint>, rank_type bigint,
        hand_ranking bigint, ranking bigint, reward_chip bigint""",
}


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet` (a file or a directory) without deduplicating it."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the loaded event log, one row per event delivery."""
    return read_input(spark, data_dir, "api_events")


def read_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the uploaded files, one row per file with its full contents."""
    return read_input(spark, data_dir, "event_files")


def read_hands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the staged hands. Rows with the same hand_id are duplicates."""
    return read_input(spark, data_dir, "hands")


def read_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the staged actions, one row per hand, phase and action order."""
    return read_input(spark, data_dir, "player_actions")


def read_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the staged results. Rows with the same hand_id and player_id are duplicates."""
    return read_input(spark, data_dir, "hand_results")


def read_staged(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the staged hands, actions and results, in that order."""
    return (
        read_hands(spark, data_dir),
        read_actions(spark, data_dir),
        read_results(spark, data_dir),
    )


def deduplicate_hands(hands: DataFrame) -> DataFrame:
    """Deduplicate hands on hand_id, with map-side deduplication before the shuffle."""
    return hands.dropDuplicates(["hand_id"])


def deduplicate_results(results: DataFrame) -> DataFrame:
    """Deduplicate results on hand and player, with map-side deduplication before the shuffle."""
    return results.dropDuplicates(["hand_id", "player_id"])
