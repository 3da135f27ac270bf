"""Warehouse layout: one subdirectory per layer, each containing one table per model."""

import uuid
from collections.abc import Sequence

from pyspark.sql import SparkSession

from handmill.storage.scratch import get_checkpoint_root
from handmill.storage.table import KeyedTable, Table

SOURCE = "source"
STAGING = "staging"
INTERMEDIATE = "intermediate"
MART = "mart"
QUALITY = "quality"
ACCEPTED = "accepted"
QUARANTINE = "quarantine"
LIVE = "live"
LEARNED = "learned"
EXPORTS = "exports"


class Warehouse:
    """The tables under `root`, which defaults to a new directory in the checkpoint root."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (
            root
            or f"{get_checkpoint_root(spark)}/handmill-warehouse-{uuid.uuid4().hex}"
        )

    def location(self, layer: str, name: str) -> str:
        """Return the directory for a table, fitted model or streaming checkpoint."""
        return f"{self.root}/{layer}/{name}"

    def table(self, layer: str, name: str, clustered_by: str | None = None) -> Table:
        """Return a table that supports overwrites and appends. It need not exist yet."""
        return Table(self.spark, self.location(layer, name), clustered_by)

    def keyed_table(
        self, layer: str, name: str, key: Sequence[str], clustered_by: str | None = None
    ) -> KeyedTable:
        """Return a table that supports upserts by `key`. It need not exist yet."""
        return KeyedTable(self.spark, self.location(layer, name), key, clustered_by)
