"""Data quality jobs for the tables in a data directory and the models built from them.

Each test job writes its report to the quality layer of the warehouse at `warehouse_dir` (a new
one if none is given), logs a warning if a test failed, and returns the failures of every test.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from handmill.models import staging
from handmill.models.hands import summarise_hands
from handmill.models.jobs import player_stat_counts
from handmill.models.mart import compute_player_ratios
from handmill.models.player_hands import describe_player_hands
from handmill.models.streets import flag_player_streets, summarise_streets
from handmill.quality.checks import Tables
from handmill.quality.keys import find_key_violations
from handmill.quality.profile import profile_columns
from handmill.quality.quarantine import quarantine_hands
from handmill.quality.runner import run_suites, explode_failures
from handmill.quality.suites import SOURCE_CHECKS, SUITES
from handmill.sources.event_json import with_event_time
from handmill.sources.inputs import SCHEMAS, read_events, read_input, read_staged
from handmill.storage.scratch import materialize
from handmill.storage.warehouse import QUALITY, Warehouse


def source_tests(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run the 22 source tests on the raw events."""
    tables = {"raw_events": with_event_time(read_events(spark, data_dir))}
    return _run_quality_report(
        Warehouse(spark, warehouse_dir), "source_tests", tables
    ).drop("model")


def source_failing_rows(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write one row per raw event and failed test, including the invalid value."""
    failures = explode_failures(
        with_event_time(read_events(spark, data_dir)), SOURCE_CHECKS
    ).select(
        "event_id", "column_name", "test", "capture_id", "api_type_id", "bad_value"
    )
    return (
        Warehouse(spark, warehouse_dir)
        .table(QUALITY, "source_failing_rows")
        .replace(failures)
    )


def staging_tests(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the four staging tables from the event log and run their 44 tests."""
    events = read_events(spark, data_dir)
    staged = materialize(
        staging.stage_hand_events(events).drop("hole_cards", "results")
    )
    tables = {
        "stg_hand_events": staged,
        "stg_hands": staging.stage_hands(staged),
        "stg_player_actions": staging.stage_player_actions(staged),
        "stg_hand_results": staging.stage_hand_results(events),
    }
    return _run_quality_report(Warehouse(spark, warehouse_dir), "staging_tests", tables)


def street_model_tests(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the per-street table from the event log and run its 23 tests."""
    staged = staging.select_staging_inputs(
        read_events(spark, data_dir), hands=True, actions=True
    )
    streets = materialize(
        summarise_streets(staged, staging.stage_player_actions(staged))
    )
    tables = {"int_hand_streets": streets, "stg_hands": staging.stage_hands(staged)}
    return _run_quality_report(
        Warehouse(spark, warehouse_dir), "street_model_tests", tables, ["stg_hands"]
    )


def player_model_tests(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the two per-player tables and run their 36 tests."""
    hands, actions, results = read_staged(spark, data_dir)
    parent_tables = {
        "stg_hands": hands,
        "int_hands": summarise_hands(hands, actions, results),
    }
    tables = {
        "int_player_actions": flag_player_streets(actions),
        "int_player_hands": materialize(describe_player_hands(hands, actions, results)),
        **parent_tables,
    }
    return _run_quality_report(
        Warehouse(spark, warehouse_dir),
        "player_model_tests",
        tables,
        list(parent_tables),
    )


def hand_model_tests(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the per-hand table and run its 33 tests."""
    hands, actions, results = read_staged(spark, data_dir)
    summary = materialize(summarise_hands(hands, actions, results))
    tables = {"int_hands": summary, "stg_hands": hands}
    return _run_quality_report(
        Warehouse(spark, warehouse_dir), "hand_model_tests", tables, ["stg_hands"]
    )


def mart_tests(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the player statistics and run their 32 tests."""
    tables = {
        "mart_player_stats": materialize(
            compute_player_ratios(player_stat_counts(spark, data_dir))
        )
    }
    return _run_quality_report(Warehouse(spark, warehouse_dir), "mart_tests", tables)


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the duplicate keys and orphan rows in the staged tables."""
    return find_key_violations(*read_staged(spark, data_dir))


def hand_quarantine(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write valid hands for downstream models and quarantine invalid ones with failure reasons."""
    return quarantine_hands(
        *read_staged(spark, data_dir), Warehouse(spark, warehouse_dir)
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the null count and range of every column in the input tables."""
    return profile_columns(
        {name: read_input(spark, data_dir, name) for name in SCHEMAS}
    )


def _run_quality_report(
    warehouse: Warehouse,
    report_name: str,
    tables: Tables,
    reference_only: Sequence[str] = (),
) -> DataFrame:
    suites = {model: SUITES[model] for model in tables if model not in reference_only}
    return run_suites(suites, tables, warehouse.table(QUALITY, report_name)).rows.drop(
        "passed"
    )
