"""Tests that sorts, joins and aggregations scale task count, not task size, with the event log."""

from collections.abc import Iterator
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from handmill.models.jobs import stg_hand_events
from handmill.operators.slicing import MIN_SLICE_ROWS_SETTING, TASK_ROWS_SETTING
from handmill.plans.build import MODELS, Build
from handmill.plans.jobs import warehouse_catalog
from handmill.session import temporary_settings
from handmill.sources.inputs import read_events
from handmill.sources.merge import merge_events
from handmill.storage.warehouse import SOURCE, STAGING, Warehouse
from tests.metering import measure_max_task_shuffle_read_rows

EVENTS, TASK_ROWS = 24_000, 1_000


@pytest.fixture
def long_log(spark, tmp_path) -> Iterator[str]:
    """Yield a data directory of four-event hands, skewed so that one capture holds a third."""
    spark.range(EVENTS).selectExpr(
        "id AS event_id",
        f"if(id < {EVENTS // 3}, 0, id DIV 20) AS capture_id",
        "id AS timestamp_ms",
        "303 + id % 4 AS api_type_id",
        "if(id % 4 = 3, id DIV 4, NULL) AS hand_id",
    ).write.parquet(str(tmp_path / "api_events.parquet"))
    settings = {TASK_ROWS_SETTING: str(TASK_ROWS), MIN_SLICE_ROWS_SETTING: "1"}
    with temporary_settings(spark, settings):
        yield str(tmp_path)


@pytest.fixture
def played_log(spark, tmp_path) -> Iterator[str]:
    """Yield a data directory of two-action, two-result hands, with too few shuffle partitions."""
    players_expr = "array(id DIV 4 % 100, 100 + id DIV 4 % 100)"
    result_expr = """named_struct('user_id', player, 'hole_cards', array(0L, 1L), 'rank_type', 1L,
        'hand_ranking', 1L, 'ranking', 1L, 'reward_chip', id)"""
    spark.range(EVENTS).selectExpr(
        "id AS event_id",
        "id DIV 20 AS capture_id",
        "id AS timestamp_ms",
        "array(303L, 304L, 304L, 306L)[id % 4] AS api_type_id",
        "0L AS phase",
        "id % 2 AS seat_index",
        f"if(id % 4 = 0, {players_expr}, NULL) AS seat_user_ids",
        "if(id % 4 = 3, id DIV 4, NULL) AS hand_id",
        f"if(id % 4 = 3, transform({players_expr}, player -> {result_expr}), NULL) AS results",
    ).write.parquet(str(tmp_path / "api_events.parquet"))
    settings = {
        TASK_ROWS_SETTING: str(TASK_ROWS),
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with temporary_settings(spark, settings):
        yield str(tmp_path)


def assert_staged_by_small_tasks(warehouse: Warehouse) -> None:
    """Check task sizes using staged file row counts, since each sort task writes one file."""
    files = Path(warehouse.location(STAGING, "stg_hand_events")).rglob("*.parquet")
    row_counts = [pq.read_metadata(file).num_rows for file in files]
    assert sum(row_counts) == EVENTS and max(row_counts) < 2 * TASK_ROWS


def test_staging_task_count_scales_with_input_size(spark, long_log, warehouse):
    staged_df = stg_hand_events(spark, long_log, warehouse.root)
    assert staged_df.where("hand_id = event_id DIV 4").count() == EVENTS
    assert_staged_by_small_tasks(warehouse)


def test_resumed_build_stages_in_small_tasks(spark, long_log, warehouse):
    events_df = read_events(spark, long_log)
    Build(warehouse).write_models(events_df, ["stg_hand_results"])
    resumed_build = Build(warehouse, resume=True)
    resumed_build.write_models(events_df, ["stg_hand_results", "stg_hand_events"])
    assert resumed_build.written == ["stg_hand_events"]
    assert_staged_by_small_tasks(warehouse)


def test_catalog_build_stages_in_small_tasks(spark, long_log, warehouse):
    catalog_df = warehouse_catalog(spark, long_log, warehouse.root)
    row_counts = dict(catalog_df.select("table_name", "row_count").collect())
    assert (row_counts["staging.stg_hand_events"], row_counts["staging.stg_hands"]) == (
        EVENTS,
        EVENTS // 4,
    )
    assert_staged_by_small_tasks(warehouse)


@pytest.mark.parametrize("offered", ["true", "event_id % 100 < 2"], ids=["all", "few"])
def test_merge_compares_events_in_small_tasks(spark, played_log, warehouse, offered):
    events_df = read_events(spark, played_log)
    original_conf = spark.conf.getAll
    target = warehouse.table(SOURCE, "distinct_events", "timestamp_ms")

    def run_merges():
        merge_events(target, events_df.where("event_id % 100 > 0"))
        merge_events(target, events_df.where(offered))

    assert measure_max_task_shuffle_read_rows(spark, run_merges) < 5 * TASK_ROWS
    assert sorted(row.timestamp_ms for row in target.read().collect()) == list(
        range(EVENTS)
    )
    assert spark.conf.getAll == original_conf


def test_resumed_build_joins_and_aggregates_in_small_tasks(
    spark, played_log, warehouse
):
    events_df = read_events(spark, played_log)
    original_conf = spark.conf.getAll
    staging_models = [name for name, model in MODELS.items() if model.layer == STAGING]
    Build(warehouse).write_models(events_df, staging_models)
    resumed_build = Build(warehouse, resume=True)
    assert (
        measure_max_task_shuffle_read_rows(
            spark, lambda: resumed_build.write_models(events_df)
        )
        < 5 * TASK_ROWS
    )
    assert set(resumed_build.written) == MODELS.keys() - staging_models
    hand_counts = [
        row.total_hands for row in resumed_build.tables["mart_player_stats"].collect()
    ]
    assert hand_counts == [EVENTS // 400] * 200
    assert spark.conf.getAll == original_conf


def test_catalog_build_joins_and_aggregates_in_small_tasks(
    spark, played_log, warehouse
):
    row_counts = {}

    def build_catalog():
        catalog_df = warehouse_catalog(spark, played_log, warehouse.root)
        row_counts.update(catalog_df.select("table_name", "row_count").collect())

    assert measure_max_task_shuffle_read_rows(spark, build_catalog) < 5 * TASK_ROWS
    assert row_counts["intermediate.int_player_hands"] == EVENTS // 2
    assert row_counts["mart.mart_player_stats"] == 200
