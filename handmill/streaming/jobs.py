"""Jobs that backfill a live table from a data directory and return its contents.

Tables, checkpoints and streaming input directories are stored in the warehouse at `warehouse_dir`,
or in a new one by default. Rerunning a job on the same warehouse resumes from its checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession

from handmill.functions.columns import named_exprs
from handmill.sources.inputs import (
    read_actions,
    read_events,
    read_hands,
    read_results,
    read_uploads,
)
from handmill.sources.landing import land_uploads, watch_landing
from handmill.storage.files import make_folder
from handmill.storage.warehouse import Warehouse
from handmill.streaming.activity import AssembledHands, HourlyActivity, PlaySessions
from handmill.streaming.ingest import AcceptedEvents, DistinctEvents, RawEvents
from handmill.streaming.players import HandSettlement, PlayerStyles
from handmill.streaming.replay import (
    DEFAULT_NUM_DELIVERIES,
    assign_deliveries,
    get_inbox_dir,
    replay,
)


def source_auto_refresh(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Ingest each new file exactly once across restarts, and count events by capture and type."""
    raw_table = RawEvents(Warehouse(spark, warehouse_dir))
    landing_dir = get_inbox_dir(raw_table, "event_files")
    make_folder(spark, landing_dir)
    file_stream = watch_landing(spark, landing_dir)
    uploads = assign_deliveries(read_uploads(spark, data_dir), "uploaded_at")
    for delivery in range(DEFAULT_NUM_DELIVERIES):
        land_uploads(uploads.where(f"delivery = {delivery}"), landing_dir)
        raw_table.catch_up(file_stream)
    if not raw_table.table.exists():
        raw_table.apply(uploads.where("false"), "no-files")
    return (
        raw_table.read()
        .groupBy("capture_id", "api_type_id")
        .agg(
            *named_exprs(
                events="count(*)",
                files="count(DISTINCT file_id)",
                first_ms="min(timestamp_ms)",
                last_ms="max(timestamp_ms)",
            )
        )
    )


def stream_event_dedup(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Deduplicate the event stream, regardless of how late duplicates arrive."""
    live_table = DistinctEvents(Warehouse(spark, warehouse_dir))
    return replay(live_table, _read_event_deliveries(spark, data_dir))


def stream_source_validation(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Accept or quarantine each incoming event, and count both by capture and failed checks."""
    live_table = AcceptedEvents(Warehouse(spark, warehouse_dir))
    accepted = replay(live_table, _read_event_deliveries(spark, data_dir))
    return (
        accepted.selectExpr("capture_id", "'' AS reasons", "'accepted' AS destination")
        .union(
            live_table.quarantine.read().selectExpr(
                "capture_id", "reasons", "'quarantine'"
            )
        )
        .groupBy("capture_id", "reasons", "destination")
        .agg(*named_exprs(events="count(*)"))
    )


def stream_hand_assembly(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Assemble valid hands from the event stream, even if they span uploads or arrive late."""
    live_table = AssembledHands(Warehouse(spark, warehouse_dir))
    return replay(live_table, _read_event_deliveries(spark, data_dir))


def stream_hourly_activity(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain hourly traffic and gameplay counts from the event stream."""
    live_table = HourlyActivity(Warehouse(spark, warehouse_dir))
    return replay(live_table, _read_event_deliveries(spark, data_dir))


def stream_play_sessions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Sessionize the event stream by capture, using a 30-minute inactivity gap."""
    live_table = PlaySessions(Warehouse(spark, warehouse_dir))
    return replay(live_table, _read_event_deliveries(spark, data_dir))


def stream_player_stats(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert player style statistics as actions arrive."""
    actions = assign_deliveries(read_actions(spark, data_dir), "event_timestamp")
    return replay(PlayerStyles(Warehouse(spark, warehouse_dir)), actions)


def stream_hand_settlement(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Match the hand and result streams, and flag unmatched records on either side."""
    hands = assign_deliveries(read_hands(spark, data_dir), "start_timestamp")
    results = assign_deliveries(read_results(spark, data_dir), "hand_id")
    return replay(HandSettlement(Warehouse(spark, warehouse_dir)), hands, results)


def _read_event_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return assign_deliveries(read_events(spark, data_dir), "loaded_at")
