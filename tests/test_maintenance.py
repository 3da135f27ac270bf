"""Test the invariants of partial rebuilds, refreshes, the catalog, compaction and quarantine."""

from collections import Counter
from datetime import date

import pytest
from pyspark.sql.functions import array_remove

from handmill.analytics.jobs import showdown_evaluation
from handmill.definitions import get_definition_sql
from handmill.functions.times import DAY_MS, MINUTE_MS
from handmill.plans.build import (
    MODELS,
    Build,
    BuildConfig,
    model_table,
    drop_lineage_columns,
)
from handmill.plans.jobs import (
    RELAXED_GAP_SECONDS,
    downstream_rebuild,
    warehouse_catalog,
)
from handmill.plans.refresh import IncrementalWarehouse
from handmill.quality.jobs import hand_quarantine
from handmill.quality.quarantine import find_invalid_hands
from handmill.sources.archive import EventArchive
from handmill.sources.inputs import read_events
from handmill.sources.jobs import source_compaction
from handmill.storage.table import KeyedTable
from handmill.storage.warehouse import ACCEPTED, Warehouse
from tests.builders import make_action_event, deal, make_events_df, result
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.metering import measure_stage_input_rows


def snapshot_warehouse(warehouse: Warehouse) -> dict[str, Counter]:
    tables = {
        name: drop_lineage_columns(model_table(warehouse, name).read())
        for name in MODELS
    }
    return {name: Counter(map(repr, df.collect())) for name, df in tables.items()}


def snapshot_full_build(
    events, config: BuildConfig = BuildConfig()
) -> dict[str, Counter]:
    build = Build(Warehouse(events.sparkSession), config)
    build.write_models(events)
    return snapshot_warehouse(build.warehouse)


@pytest.fixture(scope="module")
def catalogued(spark, tiny_dir):
    warehouse = Warehouse(spark)
    return warehouse_catalog(
        spark, tiny_dir, warehouse.root
    ).collect(), snapshot_warehouse(warehouse)


def test_catalog_describes_every_column(catalogued):
    catalog, tables = catalogued
    assert len(catalog) == 153 and all(row.description.strip() for row in catalog)
    assert sum(row.formula is not None for row in catalog) == 17
    assert sum(len(row.tests) for row in catalog) == 167
    for row in catalog:
        assert row.row_count == tables[row.table_name.split(".")[1]].total()
    metadata = {
        row[:2]: (row.ordinal, row.data_type, row.formula, row.tests) for row in catalog
    }
    assert metadata["staging.stg_hands", "hand_id"] == (
        1,
        "bigint",
        None,
        ["not_null", "unique"],
    )
    frequency_metadata = metadata["mart.mart_player_stats", "aggression_frequency"]
    assert frequency_metadata[:3] == (12, "double", "aggressive/(aggressive+passive)")


def test_partial_rebuild_matches_full_build(spark, tiny_dir, warehouse, catalogued):
    report = collect_sorted_rows(downstream_rebuild(spark, tiny_dir, warehouse.root))
    before = catalogued[1]
    after = snapshot_warehouse(warehouse)
    assert after == snapshot_full_build(
        read_events(spark, tiny_dir), BuildConfig(RELAXED_GAP_SECONDS)
    )
    assert after != before
    assert report == sorted(
        (
            name,
            name != "stg_hand_results",
            *map(Counter.total, (old, new, new - old, old - new)),
        )
        for name, old, new in zip(MODELS, before.values(), after.values())
    )


def test_refresh_retried_after_failure_matches_full_build(
    spark, warehouse, monkeypatch
):
    def make_hand_events(hand_id, seat):
        start = 10 * MINUTE_MS * hand_id
        entries = [{"user_id": 11 + seat, "reward_chip": hand_id}]
        call = make_action_event(start + 1, "CALL", seat_index=seat, bet_chip=5)
        return [deal(start), call, result(start + MINUTE_MS, hand_id, results=entries)]

    # A late event creates a long gap that invalidates one of player 11's ten hands; player 12 gains a tenth.
    on_time = [
        event
        for hand_id in range(19)
        for event in make_hand_events(hand_id, hand_id // 10)
    ]
    on_time.append(result(None, 19, results=[{"user_id": 12, "reward_chip": 999}]))
    late = [
        make_action_event(50_000),
        *make_hand_events(19, 1),
        result(DAY_MS, None, results=[{"user_id": 5}]),
    ]
    events = make_events_df(spark, on_time + late)
    late_events = events.where(f"event_id >= {len(on_time)}")
    incremental_warehouse = IncrementalWarehouse(warehouse)
    incremental_warehouse.rebuild(make_events_df(spark, on_time))

    def fail_on_int_hands(table, keys, rows):
        assert not table.location.endswith("int_hands"), "made-up failure"
        original_replace_keys(table, keys, rows)

    original_replace_keys = KeyedTable.replace_keys
    with monkeypatch.context() as patch, pytest.raises(
        AssertionError, match="made-up failure"
    ):
        patch.setattr(KeyedTable, "replace_keys", fail_on_int_hands)
        incremental_warehouse.refresh(events, late_events)
    incremental_warehouse.refresh(events, late_events)

    ignored = {"stg_hand_events": None}
    assert (
        snapshot_warehouse(warehouse) | ignored == snapshot_full_build(events) | ignored
    )
    player_stats = model_table(warehouse, "mart_player_stats").read()
    assert collect_sorted_rows(player_stats, "player_id", "total_hands") == [(12, 10)]


def test_compaction_preserves_events_and_writes_one_file_per_date(
    spark, tiny_dir, warehouse
):
    report = source_compaction(spark, tiny_dir, warehouse.root).collect()
    archived_events = EventArchive(warehouse).table.read().drop("event_date")
    assert collect_sorted_rows(archived_events) == collect_sorted_rows(
        read_events(spark, tiny_dir)
    )
    assert sum(row.events for row in report) == archived_events.count()
    assert (
        {row.files_after for row in report}
        == {1}
        < {row.files_before for row in report}
    )


def test_compaction_splits_skewed_date_and_range_reads_prune_other_dates(
    spark, warehouse
):
    archive = EventArchive(warehouse)
    timestamp_expr = (
        f"if(id % 3 = 0, 0, nullif(id % 100, 1)) * {DAY_MS} AS timestamp_ms"
    )
    events = spark.range(9000).selectExpr(
        "id AS event_id", "1L AS capture_id", timestamp_expr
    )
    archive.load(events)
    archive.compact(rows_per_file=500)
    file_counts = dict(
        collect_sorted_rows(archive.describe_dates(), "event_date", "files")
    )
    assert (
        file_counts.pop(date(1970, 1, 1)) >= 4
        and set(file_counts.values()) == {1}
        and None in file_counts
    )

    archive.load(events.limit(1))
    week_df = archive.read_dates(date(1970, 2, 1), date(1970, 2, 7))
    assert (
        week_df.count() == 420
        and sum(measure_stage_input_rows(spark, week_df.collect)) < 2000
    )
    assert archive.table.read().count() == 9001


@pytest.mark.parametrize(
    ("folder", "least_misranked"), [("rough_dir", 0), ("medium_dir", 1)]
)
def test_quarantine_reasons_match_validation_failures(
    spark, request, folder, least_misranked
):
    data_dir = request.getfixturevalue(folder)
    report = hand_quarantine(spark, data_dir)
    non_rank_report = report.drop("destination").withColumn(
        "reasons", array_remove("reasons", "rank")
    )
    assert_matches_sql(
        non_rank_report, get_definition_sql("hand_faults_besides_rank"), data_dir
    )
    hands = report.collect()
    showdowns = showdown_evaluation(spark, data_dir).collect()
    misranked_ids = {row.hand_id for row in showdowns if row.mismatch}
    assert {row.hand_id for row in hands if "rank" in row.reasons} == misranked_ids
    assert len(misranked_ids) >= least_misranked
    assert all((row.destination == "accepted") == (not row.reasons) for row in hands)


def test_accepted_hands_pass_validation(spark, tiny_dir, warehouse):
    report = hand_quarantine(spark, tiny_dir, warehouse.root)
    table_names = ("hands", "player_actions", "hand_results")
    accepted = [warehouse.table(ACCEPTED, name).read() for name in table_names]
    assert 0 < accepted[0].count() == report.where("destination = 'accepted'").count()
    assert find_invalid_hands(*accepted).collect() == []
