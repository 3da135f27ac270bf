"""An event archive that is loaded incrementally and periodically compacted by event date."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from handmill.functions.columns import named_exprs
from handmill.functions.times import from_epoch_ms
from handmill.storage.scratch import materialize
from handmill.storage.warehouse import SOURCE, Warehouse

ROWS_PER_FILE = 5_000_000


class EventArchive:
    """Stores each loaded event unchanged, plus its UTC `event_date` (null without a timestamp)."""

    def __init__(self, warehouse: Warehouse, name: str = "event_archive"):
        self.table = warehouse.table(SOURCE, name, clustered_by="event_date")

    def load(self, events: DataFrame, label: str = "", is_first: bool = False) -> None:
        """Append the events, idempotently per label. If `is_first`, overwrite the archive."""
        dated_df = events.select(
            "*", *named_exprs(event_date=f"date({from_epoch_ms('timestamp_ms')})")
        )
        (self.table.replace if is_first else self.table.append)(dated_df, label)

    def read_dates(self, start_date: date, end_date: date) -> DataFrame:
        """Read the events in an inclusive date range, using file statistics for data skipping."""
        return self.table.read().where(col("event_date").between(start_date, end_date))

    def compact(self, rows_per_file: int = ROWS_PER_FILE) -> None:
        """Rewrite all rows range-partitioned by date; readers see the old files until it completes.

        Each date is written to a single file unless it has more than `rows_per_file` rows.
        """
        events = self.table.read()
        date_counts = materialize(
            events.groupBy(col("event_date").alias("counted_date")).count()
        )
        num_files = (
            date_counts.agg(F.sum("count")).first()[0] or 0
        ) // rows_per_file + 1
        # Safe to broadcast: there are fewer oversized dates than output files.
        oversized_dates = broadcast(date_counts.where(f"count > {rows_per_file}"))
        salt = expr(f"pmod(xxhash64(event_id), count DIV {rows_per_file} + 1)")
        self.table.replace(
            events.join(oversized_dates, expr("event_date <=> counted_date"), "left")
            .repartitionByRange(num_files, "event_date", salt)
            .select(*events.columns)
        )

    def describe_dates(self) -> DataFrame:
        """Return the event, capture and file counts and the min and max event id for each date."""
        events_with_path = self.table.read().select("*", "_metadata.file_path")
        return events_with_path.groupBy("event_date").agg(
            *named_exprs(
                events="count(*)",
                captures="count(DISTINCT capture_id)",
                first_event_id="min(event_id)",
                last_event_id="max(event_id)",
                files="bigint(array_size(collect_set(xxhash64(file_path))))",
            )
        )
