"""Load and audit the uploaded files in a data directory.

Tables are written to the warehouse at `warehouse_dir`, or to a new one if none is given.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from handmill.functions.columns import named_exprs
from handmill.session import run_concurrently
from handmill.sources.archive import EventArchive
from handmill.sources.audit import audit_files, count_payload_keys
from handmill.sources.event_json import parse_files
from handmill.sources.inputs import read_events, read_uploads
from handmill.sources.landing import land_in_scratch, read_landing
from handmill.sources.merge import merge_events
from handmill.sources.schema import EVENT_IDENTITY
from handmill.storage.scratch import materialize
from handmill.storage.warehouse import QUALITY, SOURCE, Warehouse
from handmill.streaming.replay import assign_deliveries

NUM_LOADS = 10


def source_files_read(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Land the files and overwrite the source table with their events, including the raw JSON."""
    events = parse_files(
        read_landing(spark, land_in_scratch(read_uploads(spark, data_dir)))
    )
    stored_df = (
        Warehouse(spark, warehouse_dir).table(SOURCE, "raw_events").replace(events)
    )
    return stored_df.drop("raw_json")


def source_file_audit(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report the load status of every uploaded file and quarantine the unreadable ones."""
    warehouse = Warehouse(spark, warehouse_dir)
    return audit_files(
        read_uploads(spark, data_dir),
        report=warehouse.table(QUALITY, "load_report"),
        quarantine=warehouse.table(QUALITY, "quarantined_files"),
    )


def payload_key_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the JSON keys of each event type, when they were seen and whether they are declared."""
    return count_payload_keys(read_uploads(spark, data_dir))


def source_merge_new_files(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge uploaded events into the loaded ones without duplicates; return counts per capture."""
    target = Warehouse(spark, warehouse_dir).table(
        SOURCE, "distinct_events", "timestamp_ms"
    )

    def read_new_files() -> DataFrame:
        events = parse_files(
            read_landing(spark, land_in_scratch(read_uploads(spark, data_dir)))
        )
        return materialize(events.select(*EVENT_IDENTITY))

    incoming_df, _ = run_concurrently(
        spark,
        [read_new_files, lambda: merge_events(target, read_events(spark, data_dir))],
    )
    existing_df = target.read()
    merge_events(target, incoming_df)
    return (
        existing_df.selectExpr("capture_id", "'before' AS side")
        .union(incoming_df.selectExpr("capture_id", "'offered'"))
        .union(target.read().selectExpr("capture_id", "'after'"))
        .groupBy("capture_id")
        .agg(
            *named_exprs(
                events_before="count_if(side = 'before')",
                offered="count_if(side = 'offered')",
                inserted="count_if(side = 'after') - count_if(side = 'before')",
                events_after="count_if(side = 'after')",
            )
        )
    )


def source_compaction(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the events in batches, compact them by date, and count the files per date."""
    archive = EventArchive(Warehouse(spark, warehouse_dir))
    batched_df = assign_deliveries(read_events(spark, data_dir), "loaded_at", NUM_LOADS)
    for batch_id in range(NUM_LOADS):
        archive.load(
            batched_df.where(f"delivery = {batch_id}").drop("delivery"),
            is_first=batch_id == 0,
        )
    pre_compaction_df = archive.describe_dates().selectExpr(
        "event_date AS day", "files AS files_before"
    )
    archive.compact()
    comparison_df = archive.describe_dates().join(
        pre_compaction_df, expr("event_date <=> day")
    )
    return comparison_df.selectExpr("* EXCEPT (day, files)", "files AS files_after")
