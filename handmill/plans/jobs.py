"""Multi-table jobs that run against a data directory.

Tables are written to the warehouse at `warehouse_dir`, or to a new one if none is given.
"""

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from handmill.functions.columns import literal
from handmill.functions.times import from_epoch_ms
from handmill.logs.delivery import LATE_AFTER_MS
from handmill.plans.adhoc import run_and_export, export_json, run_query
from handmill.plans.build import (
    Build,
    BuildConfig,
    full_refresh,
    model_table,
    rebuild_downstream,
)
from handmill.plans.changes import compare_by_key
from handmill.plans.publish import write_catalog
from handmill.plans.refresh import IncrementalWarehouse
from handmill.plans.repair import IncrementalHands
from handmill.sources.inputs import read_events, read_input, read_uploads
from handmill.sources.landing import land_in_scratch
from handmill.storage.scratch import new_scratch_path
from handmill.storage.warehouse import EXPORTS, Warehouse

PAYOUT_PER_HAND_SQL = """
    SELECT hand_id, bb, community_cards, paid
    FROM (SELECT DISTINCT hand_id, bb, community_cards FROM hands)
    LEFT JOIN (
        SELECT hand_id, sum(reward_chip) AS paid
        FROM (SELECT DISTINCT hand_id, player_id, reward_chip FROM hand_results)
        GROUP BY hand_id
    ) USING (hand_id)
"""

_REWARDS_SQL = """
    SELECT player_id, reward_chip
    FROM (SELECT DISTINCT hand_id, player_id, reward_chip FROM hand_results)"""
_PAYOUT_PER_PLAYER_SQL = """
    SELECT player_id, count(*) AS hand_count, sum(reward_chip) AS paid
    FROM {table} GROUP BY player_id; -- one row per player"""
# A full table lifecycle. The last statement fails because the table has been dropped.
REWARD_TABLE_STATEMENTS = (
    f"CREATE TABLE {{table}} USING parquet LOCATION {{folder}} AS {_REWARDS_SQL} WHERE reward_chip > 0",
    f"INSERT INTO {{table}} {_REWARDS_SQL} WHERE (reward_chip > 0) IS NOT TRUE",
    "DESCRIBE {table}",
    _PAYOUT_PER_PLAYER_SQL,
    "DROP TABLE {table}",
    _PAYOUT_PER_PLAYER_SQL,
)

RELAXED_GAP_SECONDS = 60

_LATENESS_CUTOFF = from_epoch_ms(f"try_add(timestamp_ms, {LATE_AFTER_MS})")
_IS_LATE = f"coalesce(loaded_at > {_LATENESS_CUTOFF}, false)"


def full_refresh_build(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build and test all nine models from the uploaded files, and return the player statistics."""
    warehouse = Warehouse(spark, warehouse_dir)
    full_refresh(spark, land_in_scratch(read_uploads(spark, data_dir)), warehouse.root)
    return model_table(warehouse, "mart_player_stats").read()


def late_events_upsert(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build hands from on-time events, upsert from late events, and return the diff per hand."""
    events = read_events(spark, data_dir)
    hands = IncrementalHands(Warehouse(spark, warehouse_dir))
    before = hands.rebuild(events.where(f"NOT {_IS_LATE}"))
    hands.repair(events, events.where(_IS_LATE))
    return compare_by_key(before, hands.table.read(), "hand_id").select(
        "hand_id",
        "change",
        "start_timestamp",
        "end_timestamp",
        "game_type",
        "community_cards",
    )


def adhoc_query_json(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Query the payout per hand with SQL and export the result as JSON."""
    tables = {
        name: read_input(spark, data_dir, name) for name in ("hands", "hand_results")
    }
    export_table = Warehouse(spark, warehouse_dir).table(EXPORTS, "payout_per_hand")
    return export_json(
        run_query(spark, PAYOUT_PER_HAND_SQL, tables), export_table, "hand_id"
    )


def adhoc_statements(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Create, populate, describe, query and drop a rewards table, one SQL statement at a time."""
    warehouse = Warehouse(spark, warehouse_dir)
    tables = {"hand_results": read_input(spark, data_dir, "hand_results")}
    params = {
        "table": f"rewards_{uuid.uuid4().hex}",
        "folder": literal(new_scratch_path(spark)),
    }
    results = []
    for number, statement in enumerate(REWARD_TABLE_STATEMENTS, 1):
        export_table = warehouse.table(EXPORTS, f"statement_{number}")
        result = run_and_export(spark, statement.format(**params), tables, export_table)
        results.append(result.selectExpr(f"{number} AS statement", "*"))
    return reduce(DataFrame.union, results)


def downstream_rebuild(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build all models, rebuild those affected by a larger gap threshold, and count changes."""
    warehouse = Warehouse(spark, warehouse_dir)
    events = read_events(spark, data_dir)
    Build(warehouse).write_models(events)
    return rebuild_downstream(
        warehouse, "stg_hand_events", events, BuildConfig(RELAXED_GAP_SECONDS)
    )


def incremental_mart_refresh(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build from on-time events, refresh with late events, and return the diff per player."""
    events = read_events(spark, data_dir)
    incremental = IncrementalWarehouse(Warehouse(spark, warehouse_dir))
    incremental.rebuild(events.where(f"NOT {_IS_LATE}"))
    stats_table = model_table(incremental.warehouse, "mart_player_stats")
    before = stats_table.read()
    incremental.refresh(events, events.where(_IS_LATE))
    return compare_by_key(
        before, stats_table.read(), "player_id", hands_before="total_hands"
    )


def warehouse_catalog(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build all models, publish them as SQL views, and return the column catalog."""
    warehouse = Warehouse(spark, warehouse_dir)
    Build(warehouse).write_models(read_events(spark, data_dir))
    return write_catalog(warehouse)
