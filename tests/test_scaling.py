"""Test the physical plan properties needed at scale, and the handling of empty inputs."""

import re

import pytest

from handmill.catalog import JOBS
from handmill.models.hands import summarise_hands
from handmill.models.player_hands import describe_player_hands
from handmill.models.segments import StartRule
from handmill.models.staging import stage_hand_events, stage_hand_results
from handmill.models.streets import flag_player_streets
from handmill.operators.salting import salted_join, with_group_totals
from handmill.operators.slicing import plan_slices
from handmill.quality.runner import count_failures
from handmill.quality.suites import SOURCE_CHECKS
from handmill.session import temporary_settings
from handmill.sources.event_json import with_event_time
from handmill.sources.inputs import read_actions, read_events, read_staged
from tests.comparing import collect_sorted_rows
from tests.metering import measure_stage_input_rows


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count(operator: str, plan: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


def test_staging_hand_events_shuffles_once_by_slice(spark, small_dir, sliced, plan_of):
    plan = plan_of(stage_hand_events(read_events(spark, small_dir)))
    assert count("Exchange", plan) == 1
    assert re.search(r"hashpartitioning\(capture_id#\w+, _slice#", plan)


def test_skewed_capture_adds_two_scans_regardless_of_downstream_steps(spark, tmp_path):
    total_rows, hot_key_rows = 600_000, 120_000
    spark.range(total_rows).selectExpr(
        "id AS event_id",
        f"if(id < {hot_key_rows}, 0, id DIV 100) AS capture_id",
        "id AS timestamp_ms",
        "303 + id % 4 AS api_type_id",
    ).write.parquet(str(tmp_path / "api_events.parquet"))

    def run_staging():
        events_df = read_events(spark, str(tmp_path))
        rule = StartRule.FIRST_DEAL_AFTER_RESULT
        assert stage_hand_events(events_df, start_rule=rule).count() == total_rows

    input_row_counts = measure_stage_input_rows(spark, run_staging)
    assert [n for n in input_row_counts if n > 1.1 * hot_key_rows] == [total_rows] * 3
    assert sum(input_row_counts) < 3 * total_rows + 3.1 * hot_key_rows


def test_hot_key_is_sliced_regardless_of_file_size(spark, tmp_path):
    skewed_df = spark.range(2_000_000).selectExpr("1L AS key", "id DIV 1000 AS at")
    skewed_df.write.parquet(str(tmp_path / "copies"))
    assert sum(file.stat().st_size for file in tmp_path.rglob("*.parquet")) < 100_000
    assert (
        len(
            plan_slices(
                spark.read.parquet(str(tmp_path / "copies")), ["key"], ["at"]
            ).cuts
        )
        > 32
    )


@pytest.mark.parametrize("model", [summarise_hands, describe_player_hands])
def test_intermediate_models_scan_actions_once(spark, small_dir, plan_of, model):
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = plan_of(model(*read_staged(spark, small_dir)))
    assert count("Scan", plan) == 3 and count("Exchange", plan) <= 4


def test_salted_joins_match_unsalted_results_and_distribute_hot_key(spark):
    df = spark.range(9000).selectExpr("id", "if(id % 3 = 0, NULL, id DIV 30) AS key")
    lookup_df = df.groupBy("key").count().where("key IS NULL OR key % 2 = 0")
    expected_df = df.selectExpr("*", "count(*) OVER (PARTITION BY key) AS count")
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with temporary_settings(spark, settings):
        totals_df = with_group_totals(df, ["key"], ["id"], count=("sum", "1"))
        joined_df = salted_join(df, lookup_df, ["key"], ["id"])
        assert collect_sorted_rows(totals_df) == collect_sorted_rows(expected_df)
        assert collect_sorted_rows(joined_df) == collect_sorted_rows(
            expected_df.where("key IS NULL OR key % 2 = 0")
        )
        for salted_df in (totals_df, joined_df):
            key_partitions = salted_df.selectExpr(
                "key", "spark_partition_id()"
            ).collect()
            assert (
                len(
                    {
                        partition_id
                        for key, partition_id in key_partitions
                        if key is None
                    }
                )
                >= 4
            )


def test_staging_results_reads_only_result_events_without_shuffle(
    spark, small_dir, plan_of
):
    plan = plan_of(stage_hand_results(read_events(spark, small_dir)))
    assert "EqualTo(api_type_id,306)" in plan and "seat_user_ids" not in plan
    assert count("Exchange", plan) == 0


def test_street_flags_use_one_shuffle(spark, small_dir, plan_of):
    assert (
        count("Exchange", plan_of(flag_player_streets(read_actions(spark, small_dir))))
        == 1
    )


def test_source_checks_share_one_scan(spark, small_dir, plan_of):
    tables = {"events": with_event_time(read_events(spark, small_dir))}
    assert count("Scan", plan_of(count_failures("events", SOURCE_CHECKS, tables))) == 1


@pytest.mark.parametrize(
    "name",
    ["player_stat_counts", "head_to_head", "all_in_equity", "global_event_order"],
)
def test_plan_has_no_cross_join_python_udf_or_single_partition(
    spark, small_dir, plan_of, name
):
    plan = plan_of(JOBS[name](spark, small_dir))
    assert not re.search("CartesianProduct|NestedLoop|EvalPython|SinglePartition", plan)


@pytest.mark.parametrize(
    "name",
    [
        "source_auto_refresh",
        "stream_play_sessions",
        "global_event_order",
        "player_circles",
        "chip_flow_rank",
        "player_style_clusters",
        "flop_win_model",
        "automated_play_screening",
        "collusion_screening",
    ],
)
def test_jobs_that_precompute_input_stats_handle_empty_input(spark, empty_dir, name):
    assert JOBS[name](spark, empty_dir).collect() == []
