"""Test that sketch estimates match exact results within their stated error bounds."""

import math

import pytest

from handmill.analytics import jobs, sketches
from handmill.definitions import get_definition_sql
from tests.comparing import collect_sorted_rows, run_sql


@pytest.fixture(params=["medium_dir", "rough_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def query_exact_results(
    name: str, data_dir: str, num_key_columns: int
) -> dict[tuple, tuple]:
    rows = [
        tuple(row.values())
        for row in run_sql(get_definition_sql(name), data_dir).to_pylist()
    ]
    return {row[:num_key_columns]: row[num_key_columns:] for row in rows}


def with_tolerance(exact_results: dict[tuple, tuple]) -> dict[tuple, tuple]:
    return {
        key: (hand_count, pytest.approx(n, rel=0.05, abs=2))
        for key, (hand_count, n) in exact_results.items()
    }


def test_active_players(spark, data_dir):
    actual = {
        row[:2]: row[2:]
        for row in jobs.approx_active_players(spark, data_dir).collect()
    }
    assert actual == with_tolerance(
        query_exact_results("exact_active_players", data_dir, 2)
    )


def test_distinct_opponents(spark, data_dir):
    actual = {
        row[:1]: row[1:]
        for row in jobs.approx_distinct_opponents(spark, data_dir).collect()
    }
    assert actual == with_tolerance(
        query_exact_results("exact_distinct_opponents", data_dir, 1)
    )


def test_estimates_stay_accurate_when_cardinality_exceeds_sketch_size(spark):
    hands_df = spark.range(20_001).selectExpr(
        "id AS hand_id",
        "timestampadd(MONTH, id % 2, TIMESTAMP_NTZ '2024-01-01') AS start_timestamp",
        "if(id > 0, 'RING_GAME', 'TOURNAMENT') AS game_type",
        "if(id > 0, array(0L, 3 * id, 3 * id + 1, 3 * id + 2), NULL) AS seat_user_ids",
    )
    batches = [
        sketches.build_monthly_player_sketches(hands_df.where(f"hand_id % 3 = {n}"))
        for n in range(3)
    ]
    totals_df = sketches.estimate_active_players(
        batches[0].union(batches[1]).union(batches[2])
    )
    actual = {
        row.game_type: row[2:]
        for row in totals_df.where("month_start IS NULL").collect()
    }
    assert actual[None] == (20_001, pytest.approx(60_001, rel=0.05))
    assert actual["TOURNAMENT"] == (1, 0)

    frequent_player = (
        sketches.estimate_distinct_opponents(hands_df).where("player_id = 0").first()
    )
    assert frequent_player.approx_opponents == pytest.approx(60_000, rel=0.05)


def test_pot_quantiles(spark, data_dir):
    exact_results = query_exact_results("sorted_pots", data_dir, 2)
    actual = jobs.approx_pot_quantiles(spark, data_dir).collect()
    assert len(actual) == len(exact_results)
    for row in actual:
        (pots,) = exact_results[row[:2]]
        assert (row.hand_count, row.max_pot_bb) == (len(pots), pots[-1])
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            min_rank = max(math.floor((quantile - 0.005) * len(pots)), 1)
            assert (
                estimate
                in pots[min_rank - 1 : math.ceil((quantile + 0.005) * len(pots)) + 1]
            )


def test_frequent_sequences(spark, data_dir):
    exact_counts = {
        key: n
        for (key,), (n,) in query_exact_results(
            "exact_sequence_counts", data_dir, 1
        ).items()
    }
    hand_count = sum(exact_counts.values())
    actual = jobs.approx_frequent_sequences(spark, data_dir).collect()

    assert {row[0] for row in actual} >= {
        key for key, n in exact_counts.items() if n >= 0.005 * hand_count
    }
    for sequence, estimate, total_hands in actual:
        assert exact_counts[sequence] >= 0.004 * hand_count
        assert abs(estimate - exact_counts[sequence]) <= 0.001 * hand_count
        assert total_hands == hand_count


def test_oversized_hand_is_counted_once(spark, sliced):
    actions_df = spark.range(9000).selectExpr(
        "least(id div 2, 3000) AS hand_id",
        "id % 2 AS phase",
        "id AS action_order",
        "'CALL' AS action_name",
    )
    assert collect_sorted_rows(sketches.estimate_frequent_sequences(actions_df)) == [
        ("C/C", 3000, 3001)
    ]


def test_empty_input_returns_grand_total_row(spark, empty_dir):
    assert collect_sorted_rows(jobs.approx_active_players(spark, empty_dir)) == [
        (None, None, 0, 0)
    ]
