"""Streaming ingestion: load new files, deduplicate events and quarantine invalid ones."""

from pyspark.sql import DataFrame

from handmill.quality.runner import failed_test_names
from handmill.quality.suites import SOURCE_CHECKS
from handmill.session import run_concurrently
from handmill.sources.event_json import parse_files, with_event_time
from handmill.sources.landing import coalesce_small_files, warn_of_unknown_captures
from handmill.sources.merge import merge_events
from handmill.storage.warehouse import QUALITY, SOURCE, Warehouse
from handmill.streaming.live_table import LiveTable


class RawEvents(LiveTable):
    """Append-only source table of events from the files discovered by `watch_landing`."""

    layer = SOURCE
    name = "raw_events"
    inputs = ("event_files",)

    def apply(self, batch: DataFrame, label: str) -> None:
        """Parse the batch's readable files and append their events."""
        warn_of_unknown_captures(
            self.table.append(parse_files(coalesce_small_files(batch)), label)
        )


class DistinctEvents(LiveTable):
    """One row per distinct event, regardless of how late duplicates arrive."""

    layer = SOURCE
    name = "distinct_events"
    clustered_by = "timestamp_ms"

    def apply(self, batch: DataFrame, label: str) -> None:
        """Append the batch's events that are not already in the table."""
        merge_events(self.table, batch, label)


class AcceptedEvents(LiveTable):
    """Events that pass all source checks. Failures are written to `quarantine` with `reasons`."""

    name = "accepted_events"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.quarantine = warehouse.table(QUALITY, "quarantined_events")
        self.all_tables.append(self.quarantine)

    def transform(self, events: DataFrame) -> DataFrame:
        """Add a `reasons` column listing the checks that each event fails."""
        reasons_expr = f"{failed_test_names(SOURCE_CHECKS)} AS reasons"
        return with_event_time(events).selectExpr(*events.columns, reasons_expr)

    def apply(self, batch: DataFrame, label: str) -> None:
        """Append each event to either the accepted table or the quarantine table."""
        run_concurrently(
            batch.sparkSession,
            [
                lambda: self.table.append(
                    batch.where("reasons = ''").drop("reasons"), label
                ),
                lambda: self.quarantine.append(batch.where("reasons <> ''"), label),
            ],
        )
