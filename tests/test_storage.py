"""Tests that table writes are atomic and idempotent, and never delete existing files."""

from pathlib import Path

import pytest

from handmill.functions.times import DAY_MS
from handmill.operators.pruning import prune_to_batch_days
from handmill.session import run_concurrently
from handmill.storage.scratch import materialize, scratch_block, get_checkpoint_root
from handmill.storage.warehouse import Warehouse
from tests.builders import frame
from tests.comparing import collect_sorted_rows

KEY_VALUE_SCHEMA = "key bigint, value string"


def test_replace_preserves_snapshot_for_existing_readers(spark, warehouse):
    table = warehouse.table("layer", "numbers")
    snapshot_df = table.replace(spark.range(3))
    table.append(spark.range(3, 4))
    table.replace(spark.range(10, 12))

    assert collect_sorted_rows(warehouse.table("layer", "numbers").read()) == [
        (10,),
        (11,),
    ]
    assert snapshot_df.count() == 3
    assert [Path(directory).is_dir() for directory in table.superseded()] == [
        True,
        True,
    ]


def test_read_ignores_uncommitted_writes(spark, warehouse):
    table = warehouse.table("layer", "numbers")
    table.append(spark.range(1), "first")
    table.append(spark.range(1, 2), "second")
    next(Path(table.location).glob("*second/_SUCCESS")).unlink()

    assert not table.holds("second")
    assert collect_sorted_rows(table.read()) == [(0,)]
    table.append(spark.range(1, 2), "second")
    assert collect_sorted_rows(table.append(spark.range(7, 9), "second")) == [(1,)]
    assert collect_sorted_rows(table.read()) == [(0,), (1,)]


def test_compaction_rewrites_only_new_appends(spark, warehouse):
    table = warehouse.table("layer", "numbers", clustered_by="id")
    for batch_id in range(5):
        table.append(spark.range(batch_id, batch_id + 1), f"batch{batch_id}")
        if batch_id % 2:
            table.compact()
    table.append(spark.range(1), "batch0")

    assert collect_sorted_rows(table.read()) == collect_sorted_rows(
        spark.table(table.publish())
    )
    assert collect_sorted_rows(table.read()) == [(batch_id,) for batch_id in range(5)]
    compacted_dirs = sorted(Path(table.location).glob("*bundle"))
    assert collect_sorted_rows(spark.read.parquet(str(compacted_dirs[1]))) == [
        (2,),
        (3,),
    ]
    assert len(table.superseded()) == 4


def test_read_raises_for_missing_table(warehouse):
    table = warehouse.table("layer", "nothing")
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_upserts_insert_update_delete_and_persist_after_compaction(spark, warehouse):
    table = warehouse.keyed_table("layer", "pairs", ["key"])
    table.replace(
        frame(
            spark,
            KEY_VALUE_SCHEMA,
            [(1, "kept"), (2, "old"), (3, "doomed"), (4, "doomed")],
        )
    )
    changes = [(2, None, False), (3, None, True), (4, None, True), (5, "new", False)]
    table.upsert(
        frame(spark, f"{KEY_VALUE_SCHEMA}, gone boolean", changes),
        "one",
        deleted="gone",
    )
    table.upsert(frame(spark, KEY_VALUE_SCHEMA, [(4, "back")]), "two")
    table.upsert(frame(spark, KEY_VALUE_SCHEMA, [(1, "a replay")]), "one")

    expected = [(1, "kept"), (2, None), (4, "back"), (5, "new")]
    assert (
        collect_sorted_rows(warehouse.keyed_table("layer", "pairs", ["key"]).read())
        == expected
    )
    table.compact()
    assert collect_sorted_rows(table.read()) == expected


def test_published_table_reflects_only_its_own_writes(spark, warehouse, tmp_path):
    table = warehouse.keyed_table("layer", "groups", ["key"])
    table.replace(
        frame(
            spark,
            KEY_VALUE_SCHEMA,
            [(None, "a"), (1, "b"), (1, "c"), (2, "d"), (3, "e")],
        )
    )
    assert table.publish() == "layer.groups"
    keys_df = frame(spark, "key bigint", [(None,), (1,), (2,)])
    table.replace_keys(
        keys_df, frame(spark, KEY_VALUE_SCHEMA, [(None, "x"), (None, "x"), (1, "y")])
    )
    Warehouse(spark, str(tmp_path / "other")).table("layer", "groups").replace(
        spark.range(1)
    )

    expected = [(None, "x"), (None, "x"), (1, "y"), (3, "e")]
    assert (
        collect_sorted_rows(spark.sql("SELECT * FROM layer.groups"))
        == collect_sorted_rows(table.read())
        == expected
    )
    with pytest.raises(ValueError, match="keyed"):
        warehouse.table("layer", "groups").read()
    warehouse.table("layer", "groups").replace(frame(spark, KEY_VALUE_SCHEMA, []))
    assert spark.table("layer.groups").count() == 0


def test_scratch_files_are_written_under_checkpoint_root(spark):
    (file,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert get_checkpoint_root(spark).removeprefix("file:") in file


def test_scratch_block_cleans_up_only_its_own_files(spark):
    def create_scratch_file():
        (file,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
        return Path(file.removeprefix("file:"))

    outer_file = create_scratch_file()
    with scratch_block(spark):
        (inner_file,) = run_concurrently(spark, [create_scratch_file])
        assert inner_file.exists()
    assert outer_file.exists() and not inner_file.exists()


def test_pruning_keeps_all_batch_days_and_skips_most_others(spark):
    stored_df = spark.range(-50, 3000).selectExpr(
        f"nullif(id, 99) * {DAY_MS} + 5 AS ms"
    )
    batch_days = [day * day - 10 for day in range(50)]
    batch_df = frame(
        spark, "ms bigint", [(None,), *((day * DAY_MS + 77,) for day in batch_days)]
    )

    retained_timestamps = {
        ms for (ms,) in prune_to_batch_days(stored_df, "ms", batch_df, "ms").collect()
    }
    assert retained_timestamps >= {None, *(day * DAY_MS + 5 for day in batch_days)}
    assert len(retained_timestamps) < 400
