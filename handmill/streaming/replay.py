"""Backfill a live table by replaying historical data through its streaming query."""

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from handmill.functions.columns import flag, literal
from handmill.session import run_concurrently
from handmill.storage import files
from handmill.streaming.live_table import LiveTable

DEFAULT_NUM_DELIVERIES = 3


def assign_deliveries(
    df: DataFrame, arrival_col: str, num_deliveries: int = DEFAULT_NUM_DELIVERIES
) -> DataFrame:
    """Add a zero-based `delivery` column by bucketing `arrival_col` into approximate quantiles."""
    percentiles = ", ".join(
        str(i / num_deliveries) for i in range(1, num_deliveries + 1)
    )
    quantiles_expr = f"cast(percentile_approx({arrival_col}, array({percentiles}), 100) AS array<string>)"
    boundaries = (df.selectExpr(quantiles_expr).first()[0] or [])[:-1]
    bucket_expr = " + ".join(
        flag(f"{arrival_col} > {literal(boundary)}") for boundary in boundaries
    )
    return df.selectExpr("*", f"{bucket_expr or 0} AS delivery")


def replay(live_table: LiveTable, *history_dfs: DataFrame) -> DataFrame:
    """Replay one DataFrame per input of `live_table` in `delivery` order and return the table.

    After each delivery the stream resumes from its checkpoint, catches up and stops, like a
    scheduled run. A warehouse supports only one backfill: a second call resumes the first if it
    was interrupted, and ingests any Parquet files since added to the inbox (see `get_inbox_dir`).
    """
    if live_table.columns:
        history_dfs = [
            history_df.select(*live_table.columns, "delivery")
            for history_df in history_dfs
        ]
    inboxes = run_concurrently(
        live_table.warehouse.spark,
        [
            partial(_Inbox, live_table, name, history_df)
            for name, history_df in zip(live_table.inputs, history_dfs)
        ],
    )
    streams = [inbox.stream for inbox in inboxes]
    pending_deliveries = sorted(set().union(*(inbox.waiting for inbox in inboxes)))
    for delivery in pending_deliveries:
        for inbox in inboxes:
            inbox.receive(delivery)
        live_table.catch_up(*streams)
    if not pending_deliveries:
        live_table.catch_up(*streams)
    return live_table.read()


def get_inbox_dir(live_table: LiveTable, input_name: str) -> str:
    """Return the warehouse directory that a backfilled stream monitors for the given input."""
    return live_table.warehouse.location("inbox", f"{live_table.name}/{input_name}")


class _Inbox:
    """A streaming source directory and the staged historical files to be moved into it."""

    def __init__(self, live_table: LiveTable, input_name: str, history_df: DataFrame):
        self._spark = spark = history_df.sparkSession
        self._watched = get_inbox_dir(live_table, input_name)
        self._held = f"{self._watched}-held"
        records_df = history_df.drop("delivery")
        if not files.exists(spark, self._held):
            # Write to a temporary directory and rename it, so a partial write is never staged.
            temp_dir = f"{self._held}-{uuid.uuid4().hex}"
            history_df.write.partitionBy("delivery").parquet(temp_dir)
            if not _list_deliveries(spark, temp_dir):
                # Write one batch even for empty input, so that the tables get created.
                records_df.write.parquet(f"{temp_dir}/delivery=0")
            files.move(spark, temp_dir, self._held)
        files.make_folder(spark, self._watched)
        reader = spark.readStream.schema(records_df.schema)
        self.stream = reader.parquet(self._watched, recursiveFileLookup=True)

    @property
    def waiting(self) -> set[int]:
        return _list_deliveries(self._spark, self._held)

    def receive(self, delivery: int) -> None:
        if delivery in self.waiting:
            staged_dir = f"{self._held}/delivery={delivery}"
            files.move(self._spark, staged_dir, f"{self._watched}/{delivery}")


def _list_deliveries(spark: SparkSession, directory: str) -> set[int]:
    names = files.list_child_names(spark, directory)
    return {int(name.split("=")[1]) for name in names if name.startswith("delivery=")}
