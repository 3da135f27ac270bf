"""Tune partition settings for plain aggregations and joins based on the input row count."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from handmill.operators.slicing import choose_task_count, rows_per_task
from handmill.session import temporary_settings

_ADVISORY_SIZE_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
# Approximate compressed shuffle size of a narrow numeric row. Wider rows lead to less coalescing.
_SHUFFLED_ROW_BYTES = 32


@contextmanager
def small_tasks(spark: SparkSession, row_count: int) -> Iterator[None]:
    """Temporarily configure enough partitions for an input of `row_count` rows.

    A task holds all its groups in memory, so with a fixed task count its memory use grows with the
    input. Unlike `repartition`, config overrides leave query plans unchanged, preserving map-side
    aggregation and skew join handling. They apply to the whole session, so wrap concurrent actions
    in a single `with` block instead of opening one per action.
    """
    settings = {}
    if num_tasks := choose_task_count(spark, row_count):
        target_bytes = min(
            _get_advisory_partition_bytes(spark),
            _SHUFFLED_ROW_BYTES * rows_per_task(spark),
        )
        settings = {
            "spark.sql.files.minPartitionNum": str(num_tasks),
            "spark.sql.shuffle.partitions": str(num_tasks),
            _ADVISORY_SIZE_SETTING: str(target_bytes),
        }
    with temporary_settings(spark, settings):
        yield


def _get_advisory_partition_bytes(spark: SparkSession) -> int:
    """Return the session's target size in bytes for coalescing shuffle partitions."""
    java_utils = getattr(spark._jvm, "org.apache.spark.network.util.JavaUtils")
    return java_utils.byteStringAsBytes(
        spark.conf.get(_ADVISORY_SIZE_SETTING, None) or "64m"
    )
