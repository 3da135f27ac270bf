"""Test difference counts between two versions of a table."""

from handmill.plans.changes import count_differences
from tests.builders import frame
from tests.comparing import collect_sorted_rows
from tests.metering import measure_shuffle_write_rows


def test_detects_changes_in_null_position_array_structure_and_duplicate_count(spark):
    schema = "id bigint, a bigint, b bigint, list array<struct<cards: array<bigint>>>"
    arrays = [
        None,
        [],
        [None],
        [(None,)],
        [([],)],
        [([None],)],
        [([1, None],)],
        [([None, 1],)],
    ]
    arrays += [[([1, 2],)], [([2, 1],)], [([2],), ([1],)], [([2, 1],), ([],)]]
    before = [(10 + n, 1, 1, value) for n, value in enumerate(arrays[:-1])]
    after = [(10 + n, 1, 1, value) for n, value in enumerate(arrays[1:])]
    before += [
        (None, 1, None, None),
        (None, 5, 5, None),
        *[(1, 1, 1, None), (2, 2, 2, None)] * 2,
    ]
    after += [
        (None, None, 1, None),
        (None, 5, 5, None),
        *[(1, 7, 7, None), (3, 3, 3, None)] * 2,
    ]
    before += [(4, 4, 4, [])] * 2 + [(5, 5, 5, [])]
    after += [(4, 4, 4, [])] * 3 + [(5, 5, 5, [])]

    counts_df = count_differences(
        frame(spark, schema, before), frame(spark, schema, after), "id"
    )
    assert collect_sorted_rows(counts_df) == [(20, 21, 17, 16)]


def test_shuffles_rows_only_for_changed_keys(spark):
    before_df = spark.range(50_000).selectExpr("id DIV 50 AS hand_id", "id AS pot")
    after_df = spark.range(50_100).selectExpr(
        "id DIV 50 AS hand_id", "if(id = 7, -1, id) AS pot"
    )

    def compare():
        assert count_differences(before_df, after_df, "hand_id").collect() == [
            (50_000, 50_100, 101, 1)
        ]

    assert measure_shuffle_write_rows(spark, compare) < 3_000
