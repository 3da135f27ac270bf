"""Jobs that run graph analyses on the staged tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from handmill.analytics.money import build_ledger
from handmill.network import meetings, ratings, tables
from handmill.sources.inputs import read_hands, read_results, read_staged


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute head-to-head records for player pairs with at least ten shared hands."""
    return meetings.compute_head_to_head(
        read_hands(spark, data_dir), read_results(spark, data_dir)
    )


def player_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find communities (connected components) of players who regularly play together."""
    return meetings.find_player_communities(read_hands(spark, data_dir))


def table_reconstruction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct poker tables by linking consecutive hands with matching seat assignments."""
    return tables.reconstruct_tables(read_hands(spark, data_dir))


def chip_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank players by PageRank over chip flows, giving more weight to chips won from winners."""
    return ratings.rank_by_chip_flow(build_ledger(*read_staged(spark, data_dir)))


def showdown_strength_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate each player's hand strength at showdown, adjusted for opponent strength."""
    return ratings.rate_showdown_strength(read_results(spark, data_dir))
