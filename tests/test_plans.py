"""Test full and resumed builds, late-event repairs and ad hoc queries, partly through the CLI."""

import json
from pathlib import Path

import pytest

from handmill.cli import main
from handmill.models.jobs import mart_player_stats
from handmill.models.stretches import SurroundingRanges, index_minutes
from handmill.plans import build
from handmill.plans.adhoc import NO_ROWS_MESSAGE, iter_json_lines, run_query
from handmill.plans.changes import compare_by_key
from handmill.plans.publish import register_tables
from handmill.plans.repair import IncrementalHands, build_hands
from handmill.sources.inputs import read_uploads
from handmill.sources.landing import land_in_scratch
from tests.builders import make_action_event, deal, make_events_df, result, street
from tests.comparing import collect_sorted_rows

MINUTE_MS = 60_000


def test_rebuild_resumed_after_failure_produces_same_tables(
    spark, tiny_dir, warehouse, tmp_path, monkeypatch, capsys
):
    warehouse_args = ["--warehouse", warehouse.root]
    command = ["build", "--landing", str(tmp_path / "landing"), *warehouse_args]
    for upload in read_uploads(spark, tiny_dir).collect():
        path = tmp_path / "landing" / upload.file_path
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes((upload.file_text or "").encode())

    def snapshot_tables():
        tables = build.read_stored_tables(warehouse)
        return {name: sorted(map(repr, df.collect())) for name, df in tables.items()}

    def find_success_markers():
        return set(Path(warehouse.root).glob("*/*/*/_SUCCESS"))

    # The first build reads files staged by land_in_scratch; the second uses their original paths.
    assert (
        main(
            [
                "build",
                "--landing",
                land_in_scratch(read_uploads(spark, tiny_dir)),
                *warehouse_args,
            ]
        )
        == 0
    )
    assert "of 190 tests failed" in capsys.readouterr().out
    first_build = snapshot_tables()
    assert list(first_build) == list(build.LAYER_BY_TABLE) and all(first_build.values())

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="made-up failure"
    ):
        failing_df = spark.range(1).selectExpr(
            "int(raise_error('made-up failure')) AS hand_id"
        )
        patch.setattr(build, "summarise_hands", lambda *tables: failing_df)
        main(command)
    markers_before_resume = find_success_markers()
    assert main([*command, "--resume"]) == 0

    written_tables = {
        marker.parts[-3] for marker in find_success_markers() - markers_before_resume
    }
    assert written_tables == {"int_hands", "mart_player_stats", "build_tests"}
    assert snapshot_tables() == first_build

    capsys.readouterr()
    assert (
        main(
            ["sql", "SELECT count(raw_json) AS n FROM stg_hand_events", *warehouse_args]
        )
        == 0
    )
    assert json.loads(capsys.readouterr().out) == {
        "n": len(first_build["stg_hand_events"])
    }
    exit_code = main(["test", "int_hands", *warehouse_args])
    assert exit_code == ("FAILED" in capsys.readouterr().out)

    assert len(register_tables(warehouse)) == len(build.LAYER_BY_TABLE)
    stats_from_catalog = spark.sql("SELECT * FROM mart.mart_player_stats").collect()
    assert sorted(map(repr, stats_from_catalog)) == first_build["mart_player_stats"]

    assert main(["build", "--from", "int_player_hands", *warehouse_args]) == 0
    changes = list(map(json.loads, capsys.readouterr().out.splitlines()))
    rows_added_by_model = {
        change["model"]: change["rows_added"] for change in changes if change["rebuilt"]
    }
    assert rows_added_by_model == {"int_player_hands": 0, "mart_player_stats": 0}

    assert main(["export", "--data", str(tmp_path / "export"), *warehouse_args]) == 0
    stats_from_export = mart_player_stats(spark, str(tmp_path / "export")).collect()
    assert sorted(map(repr, stats_from_export)) == first_build["mart_player_stats"]


def test_late_events_insert_update_and_delete_hands_idempotently(spark, warehouse):
    on_time = [
        *[deal(0), result(1_000, 1)],
        *[
            deal(10 * MINUTE_MS),
            make_action_event(10 * MINUTE_MS + 30_000),
            result(11 * MINUTE_MS, 2),
        ],
        *[deal(20 * MINUTE_MS), result(21 * MINUTE_MS, 3)],
        *[deal(30 * MINUTE_MS), result(31 * MINUTE_MS, 4)],
        *[deal(40 * MINUTE_MS), result(41 * MINUTE_MS, 5), result(99 * MINUTE_MS, 6)],
        *[
            deal(500 * MINUTE_MS, capture_id=2),
            result(501 * MINUTE_MS, 7, capture_id=2),
        ],
        *[deal(200 * MINUTE_MS), result(201 * MINUTE_MS, 7)],
    ]
    late = [
        make_action_event(10 * MINUTE_MS + 15_000),
        make_action_event(20 * MINUTE_MS + 50_000),
        street(30 * MINUTE_MS + 1, 1, "As Ks Qs"),
        deal(98 * MINUTE_MS),
        make_action_event(200 * MINUTE_MS + 50_000),
    ]
    events = make_events_df(spark, on_time + late)
    hands = IncrementalHands(warehouse)
    table = hands.table
    before = hands.rebuild(make_events_df(spark, on_time))

    for _ in range(2):
        hands.repair(events, events.where(f"event_id >= {len(on_time)}"))
        assert collect_sorted_rows(table.read()) == collect_sorted_rows(
            build_hands(events)
        )
    assert dict(
        collect_sorted_rows(
            compare_by_key(before, table.read(), "hand_id"), "hand_id", "change"
        )
    ) == {
        1: "unchanged",
        2: "inserted",
        3: "deleted",
        4: "updated",
        5: "updated",
        6: "inserted",
        7: "updated",
    }


def test_late_event_selects_only_nearby_hands_for_reprocessing(spark):
    events = make_events_df(spark, [deal(5 * MINUTE_MS * i) for i in range(200)])
    affected_ranges = SurroundingRanges(
        index_minutes(events), index_minutes(events.where("event_id = 70"))
    )
    assert collect_sorted_rows(affected_ranges.events(events), "event_id") == [
        (n,) for n in range(68, 73)
    ]


def test_run_query_supports_braces_ctes_and_empty_results(spark):
    tables = {"numbers": spark.range(3)}
    query = "WITH big AS (FROM numbers SELECT id WHERE id > 0) SELECT id, '{x}' a, NULL b FROM big"

    assert list(
        iter_json_lines(run_query(spark, f"{query} ORDER BY id DESC;", tables))
    ) == [
        '{"id":2,"a":"{x}","b":null}',
        '{"id":1,"a":"{x}","b":null}',
    ]
    assert list(
        iter_json_lines(run_query(spark, f"{query} WHERE id > 5 -- none", tables))
    ) == [NO_ROWS_MESSAGE]
    assert not spark.catalog.tableExists("numbers")


def test_run_query_passes_statements_through_unchanged(spark):
    def execute(statement):
        return list(
            map(
                json.loads,
                iter_json_lines(run_query(spark, statement, {"n": spark.range(3)})),
            )
        )

    spark.range(7).createTempView("n")
    assert execute("SELECT count(*) c FROM n; -- note") == [{"c": 3}]
    assert execute("DESCRIBE n")[0]["col_name"] == "id"
    assert "Range" in execute("EXPLAIN SELECT * FROM n")[0]["plan"]
    timestamp = "2024-01-02T03:04:05.123456"
    assert execute(f"SELECT TIMESTAMP_NTZ '{timestamp}' t") == [{"t": timestamp}]
    assert spark.table("n").count() == 7 and spark.catalog.dropTempView("n")


def test_cli_lists_and_runs_jobs_by_name(spark, tiny_dir, tmp_path, capsys):
    assert main(["jobs"]) == 0
    assert "blind_structure" in capsys.readouterr().out
    output_path = str(tmp_path / "levels")
    assert (
        main(["run", "blind_structure", "--data", tiny_dir, "--output", output_path])
        == 0
    )
    assert spark.read.parquet(output_path).count() > 0
