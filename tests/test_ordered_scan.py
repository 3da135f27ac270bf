"""Test that a sliced scan matches native window functions and splits hot keys across slices."""

import random

import pytest

from handmill.operators.ordered_scan import (
    Frame,
    OrderedScan,
    lead,
    group_max,
    position,
    lag,
    running_max,
    running_min,
    running_sum,
)
from handmill.operators.slicing import plan_slices
from tests.builders import frame
from tests.comparing import collect_sorted_rows

TIME_WINDOW_SPEC = "PARTITION BY key ORDER BY at"
TIME_ID_WINDOW_SPEC = f"{TIME_WINDOW_SPEC}, id"
REFERENCE_WINDOW_FRAMES = {
    Frame.UP_TO_ROW: f"{TIME_ID_WINDOW_SPEC} ROWS UNBOUNDED PRECEDING",
    Frame.BEFORE_ROW: f"{TIME_ID_WINDOW_SPEC} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING",
    Frame.FROM_ROW: f"{TIME_ID_WINDOW_SPEC} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING",
    Frame.AFTER_ROW: f"{TIME_ID_WINDOW_SPEC} ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING",
    Frame.THROUGH_TIES: TIME_WINDOW_SPEC,
    Frame.BEFORE_TIES: f"{TIME_WINDOW_SPEC} RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING",
    Frame.WHOLE_GROUP: "PARTITION BY key",
}


@pytest.fixture(scope="module")
def rows(spark):
    """Build a DataFrame with two hot keys (one null) and a third of its rows at one timestamp."""
    rng = random.Random(1)
    return frame(
        spark,
        "id bigint, key string, at bigint, value bigint",
        [
            (
                row_id,
                rng.choice(["hot", "hot", None, f"cold {rng.randrange(40)}"]),
                rng.choice([50, rng.randrange(-100, 100), rng.randrange(10**6)]),
                rng.choice([None, rng.randrange(-9, 99)]),
            )
            for row_id in rng.sample(range(10**6), 1500)
        ],
    )


def test_scan_steps_match_window_functions(rows, sliced):
    cases = [
        (position(), f"bigint(row_number() OVER ({TIME_ID_WINDOW_SPEC}))"),
        (lag("value"), f"lag(value) OVER ({TIME_ID_WINDOW_SPEC})"),
        (lag("at"), f"lag(at) OVER ({TIME_ID_WINDOW_SPEC})"),
        (lead("value"), f"lead(value) OVER ({TIME_ID_WINDOW_SPEC})"),
    ]
    for frame_type, window in REFERENCE_WINDOW_FRAMES.items():
        cases.append(
            (
                running_sum("value", frame_type),
                f"coalesce(sum(value) OVER ({window}), 0)",
            )
        )
        if frame_type is not Frame.THROUGH_TIES:
            cases.append(
                (
                    running_max("value + at", frame_type),
                    f"max(value + at) OVER ({window})",
                )
            )
            cases.append(
                (
                    running_min("value + at", frame_type),
                    f"min(value + at) OVER ({window})",
                )
            )

    scan = OrderedScan.over(rows, ["key"], ["at", "id"])
    actual = scan.add(**{f"c{i}": step for i, (step, _) in enumerate(cases)}).rows
    expected = rows.selectExpr(
        "*", *(f"{sql} AS c{i}" for i, (_, sql) in enumerate(cases))
    )
    assert sorted(actual.collect()) == sorted(expected.collect())


def test_scan_supports_chained_steps_filters_and_subgroups(rows, sliced):
    actual = (
        OrderedScan.over(rows, ["key"], ["at", "id"])
        .add(run=running_sum("if(value > 90, 1, 0)"))
        .where("id % 3 > 0")
        .add(within=["run"], place=position(), best=group_max("value"))
    )
    expected = (
        rows.selectExpr(
            "*", f"count_if(value > 90) OVER ({TIME_ID_WINDOW_SPEC}) AS run"
        )
        .where("id % 3 > 0")
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY key, run ORDER BY at, id) AS place",
            "max(value) OVER (PARTITION BY key, run) AS best",
        )
    )
    assert collect_sorted_rows(actual.rows) == collect_sorted_rows(expected)


def test_collected_lists_preserve_order_across_slices(rows, sliced):
    expected = {}
    for row in rows.orderBy("at", "id").collect():
        expected.setdefault(row.key, []).append(row.value)
    actual = OrderedScan.over(rows, ["key"], ["at", "id"]).listed("value", "values")
    assert dict(actual.collect()) == expected


def test_hot_key_with_single_timestamp_is_split_evenly(spark, sliced):
    df = spark.range(300_000).selectExpr(
        "id", "if(id % 3 = 0, -1, id div 10) AS key", "7L AS at"
    )
    sliced_df = plan_slices(df, ["key"], ["at", "id"]).number_slices(df, "slice")
    assert (
        sliced_df.groupBy("key", "slice").count().selectExpr("max(count)").first()[0]
        < 10_000
    )


def test_slicing_is_skipped_when_no_group_is_oversized(spark, sliced):
    df = spark.range(50_000).selectExpr("id", "id div 8 AS key")
    assert plan_slices(df, ["key"], ["id"]) is None
