"""Tests for live tables with late data, out-of-order arrival and mid-batch failures."""

import json

import pytest
from pyspark.errors import StreamingQueryException

from handmill.cli import main
from handmill.definitions import get_definition_sql
from handmill.functions.times import HOUR_MS
from handmill.session import temporary_settings
from handmill.sources.inputs import SCHEMAS, read_input
from handmill.streaming.activity import (
    SESSION_GAP_MS,
    AssembledHands,
    HourlyActivity,
    PlaySessions,
)
from handmill.streaming.ingest import AcceptedEvents, DistinctEvents, RawEvents
from handmill.streaming.jobs import stream_hourly_activity
from handmill.streaming.players import HandSettlement, PlayerStyles
from handmill.streaming.replay import get_inbox_dir, replay
from tests.builders import make_action_event, deal, make_events_df, result
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.metering import measure_stage_input_rows

VALID_EVENTS_SQL = f"FROM api_events ANTI JOIN ({get_definition_sql('source_failing_rows')}) USING (event_id)"


@pytest.mark.parametrize(
    ("live_table", "expected"),
    [
        (DistinctEvents, get_definition_sql("stream_event_dedup")),
        (AcceptedEvents, VALID_EVENTS_SQL),
        (AssembledHands, get_definition_sql("stream_hand_assembly")),
        (HourlyActivity, get_definition_sql("stream_hourly_activity")),
        (PlaySessions, get_definition_sql("stream_play_sessions")),
        (PlayerStyles, get_definition_sql("stream_player_stats")),
        (HandSettlement, get_definition_sql("stream_hand_settlement")),
    ],
    ids=lambda value: getattr(value, "name", ""),
)
def test_stream_matches_batch_result_with_out_of_order_rows_and_batch_retry(
    spark, rough_dir, warehouse, live_table, expected
):
    applied_labels = []

    class FailOnceTable(live_table):
        """Fails after writing its second batch, before Spark commits it to the checkpoint."""

        def apply(self, batch_df, label):
            super().apply(batch_df, label)
            applied_labels.append(label)
            if len(applied_labels) == 2:
                raise RuntimeError("made-up failure")

        def catch_up(self, *streams, **options):
            if len(applied_labels) == 1:
                with pytest.raises(StreamingQueryException):
                    super().catch_up(*streams, **options)
            FailOnceTable(warehouse).start(*streams, **options).awaitTermination()

    input_dfs = [
        read_input(spark, rough_dir, name).selectExpr(
            "*", "pmod(xxhash64(*), 3) AS delivery"
        )
        for name in live_table.inputs
    ]
    assert_matches_sql(
        replay(FailOnceTable(warehouse), *input_dfs), expected, rough_dir
    )
    assert len(applied_labels) == 4 and applied_labels[1] == applied_labels[2]


def test_late_events_complete_invalidate_and_restore_hand(spark, warehouse):
    table = AssembledHands(warehouse)
    batches = [
        ([deal(0), make_action_event(1_000)], []),
        ([result(40_000, 7)], [(0, 7, 3)]),
        ([make_action_event(30_000)], []),
        ([make_action_event(15_000)], [(0, 7, 5)]),
        ([deal(20_000)], [(20_000, 7, 3)]),
    ]
    for batch_id, (events, expected) in enumerate(batches):
        table.apply(
            table.transform(make_events_df(spark, events, first_id=10 * batch_id)),
            f"batch{batch_id}",
        )
        assert (
            collect_sorted_rows(table.read(), "start_ms", "hand_id", "events")
            == expected
        )


def test_late_event_merges_adjacent_sessions(spark, warehouse):
    table = PlaySessions(warehouse)
    gap_ms = SESSION_GAP_MS
    table.apply(
        make_events_df(
            spark, [deal(0), deal(2 * gap_ms), make_action_event(3 * gap_ms + 1)]
        ),
        "first",
    )
    assert table.read().count() == 3
    table.apply(
        make_events_df(spark, [make_action_event(gap_ms), make_action_event(-5)]),
        "second",
    )
    assert collect_sorted_rows(table.read()) == [
        (1, -5, 2 * gap_ms, 4, 2),
        (1, 3 * gap_ms + 1, 3 * gap_ms + 1, 1, 0),
    ]


@pytest.mark.parametrize("live_table", [AssembledHands, PlaySessions, HourlyActivity])
def test_rows_read_per_batch_stay_bounded_as_history_grows(
    spark, warehouse, live_table
):
    table = live_table(warehouse)

    def ingest_days(first_day, last_day):
        """Ingest one deal per hour for each of ten captures and return the number of rows read."""
        events_df = spark.range(
            first_day * 240, (last_day + 1) * 240, numPartitions=1
        ).selectExpr(
            "id AS event_id",
            "id % 10 AS capture_id",
            f"id DIV 10 * {HOUR_MS} AS timestamp_ms",
            "303L AS api_type_id",
        )
        batch_df = table.transform(
            events_df.unionByName(make_events_df(spark, []), allowMissingColumns=True)
        )
        return sum(
            measure_stage_input_rows(
                spark, lambda: table.apply(batch_df, f"from{first_day}")
            )
        )

    # Use small row groups to simulate a large table with many files.
    with temporary_settings(spark, {"parquet.block.row.count.limit": "1200"}):
        ingest_days(0, 9)
        table.compact()
        baseline_rows_read = ingest_days(10, 14)
        ingest_days(15, 99)
        table.compact()
        assert ingest_days(100, 104) < 1.5 * baseline_rows_read


def test_stream_job_resumes_from_existing_warehouse(
    spark, tiny_dir, warehouse, monkeypatch
):
    def fail_after_first_batch(table, batch_df, label):
        assert label.startswith("batch0"), "made-up failure"
        original_apply(table, batch_df, label)

    original_apply = HourlyActivity.apply
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(HourlyActivity, "apply", fail_after_first_batch)
        stream_hourly_activity(spark, tiny_dir, warehouse.root)
    resumed_df = stream_hourly_activity(spark, tiny_dir, warehouse.root)
    assert_matches_sql(
        resumed_df, get_definition_sql("stream_hourly_activity"), tiny_dir
    )

    inbox_dir = get_inbox_dir(HourlyActivity(warehouse), "api_events")
    make_events_df(spark, [deal(0)]).write.parquet(f"{inbox_dir}/later")
    assert (
        stream_hourly_activity(spark, tiny_dir, warehouse.root).count()
        == resumed_df.count() + 1
    )


def test_many_resent_actions_count_as_one_hand(spark, warehouse):
    resent_actions_df = spark.range(1, 20_001).selectExpr(
        "1L AS hand_id",
        "TIMESTAMP_NTZ '2024-01-01' AS event_timestamp",
        "0L AS phase",
        "id AS action_order",
        "7L AS player_id",
        "if(id > 9000, 'RAISE', 'CALL') AS action_name",
        "id % 2 AS delivery",
    )
    styles_df = replay(PlayerStyles(warehouse), resent_actions_df).drop(
        "last_action_at"
    )
    assert collect_sorted_rows(styles_df) == [(7, 1, 1, 1, 11_000, 9000, 1.0, 1.0)]


def test_running_stream_ingests_new_files_and_compacts_table(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr("handmill.streaming.live_table._BATCHES_PER_COMPACTION", 2)
    inbox_dir = tmp_path / "inbox"
    inbox_dir.mkdir()
    hourly_activity = HourlyActivity(warehouse)
    events_stream = spark.readStream.schema(SCHEMAS["api_events"]).parquet(
        str(inbox_dir)
    )

    query = hourly_activity.start(events_stream, every="200 milliseconds")
    try:
        for capture_id in (1, 2, 1):
            batch_df = make_events_df(spark, [deal(5, capture_id=capture_id)])
            batch_df.coalesce(1).write.mode("append").parquet(str(inbox_dir))
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(hourly_activity.read(), "events", "captures") == [(3, 2)]
    assert len(hourly_activity.table.superseded()) == 2


def test_each_landed_file_is_loaded_once_across_runs(warehouse, tmp_path):
    landing_dir = tmp_path / "landing"
    (landing_dir / "nested").mkdir(parents=True)

    def write_and_ingest(file_name, content):
        (landing_dir / file_name).write_text(content)
        assert (
            main(
                [
                    "stream",
                    "raw_events",
                    str(landing_dir),
                    "--warehouse",
                    warehouse.root,
                ]
            )
            == 0
        )
        return [
            ms
            for (ms,) in collect_sorted_rows(
                RawEvents(warehouse).read(), "timestamp_ms"
            )
        ]

    assert write_and_ingest("a.json", json.dumps([{"timestamp": 1}] * 2)) == [1, 1]
    assert write_and_ingest("b.json.tmp", json.dumps([{"timestamp": 2}])) == [1, 1]
    # This JSON file is intentionally truncated.
    assert write_and_ingest("c.json", '[{"timestamp": 3}, {"time') == [1, 1]
    assert write_and_ingest("nested/d [1].json", json.dumps([{"timestamp": 0}])) == [
        0,
        1,
        1,
    ]
    assert main(["compact", "raw_events", "--warehouse", warehouse.root]) == 0
    assert write_and_ingest("e.json", json.dumps([{"timestamp": 4}])) == [0, 1, 1, 4]
