"""Scratch space in the shared directory configured by `spark.checkpoint.dir`.

Intermediate results are written there as Parquet. Unlike cached data, they survive executor loss
and give the optimizer accurate size statistics, so it broadcasts them only when they are small
and can split skewed join partitions when they are large.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from handmill.storage.files import TemporaryFolder

_scratch_folders_by_app: dict[str, TemporaryFolder] = {}
_block_scratch_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "scratch", default=None
)


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="handmill-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path that is cleaned up when the `scratch_block` or application exits."""
    app_id = spark.sparkContext.applicationId
    scratch_dir = _block_scratch_folder.get() or _scratch_folders_by_app.get(app_id)
    if scratch_dir is None:
        scratch_dir = _scratch_folders_by_app[app_id] = TemporaryFolder(
            spark, get_checkpoint_root(spark)
        )
    return f"{scratch_dir.path}/{uuid.uuid4().hex}"


@contextmanager
def scratch_block(spark: SparkSession) -> Iterator[None]:
    """Delete scratch files created in a `with` block on exit. Intended for long-lived sessions."""
    scratch_dir = TemporaryFolder(spark, get_checkpoint_root(spark))
    token = _block_scratch_folder.set(scratch_dir)
    try:
        yield
    finally:
        _block_scratch_folder.reset(token)
        scratch_dir.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once into scratch files and return a DataFrame that reads them."""
    return _write_and_reload(rows, new_scratch_path(rows.sparkSession))


def materialize_and_clean_up(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build_df`, then delete its intermediate scratch files."""
    path = new_scratch_path(spark)
    with scratch_block(spark):
        return _write_and_reload(build_df(), path)


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
