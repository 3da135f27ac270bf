"""Build the full warehouse layer by layer, with support for resuming interrupted builds."""

import logging
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from handmill.functions.columns import named_exprs
from handmill.models import mart, staging
from handmill.models.hands import summarise_hands
from handmill.models.player_hands import describe_player_hands
from handmill.models.segments import MAX_GAP_SECONDS, StartRule
from handmill.models.streets import flag_player_streets, summarise_streets
from handmill.operators.task_sizes import small_tasks
from handmill.plans.changes import count_differences
from handmill.quality.runner import QualityReport, run_suites
from handmill.quality.suites import SUITES
from handmill.session import run_concurrently
from handmill.sources.event_json import parse_files, with_event_id
from handmill.sources.landing import (
    UPLOAD_PATH_PATTERN,
    read_landing,
    warn_of_unknown_captures,
)
from handmill.storage import files
from handmill.storage.table import KeyedTable, Table
from handmill.storage.warehouse import (
    INTERMEDIATE,
    MART,
    QUALITY,
    SOURCE,
    STAGING,
    Warehouse,
)

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class BuildConfig:
    """Settings that affect table contents. Resume a build with the config it was started with."""

    max_gap_seconds: int = MAX_GAP_SECONDS
    start_rule: StartRule = StartRule.EVERY_DEAL
    profit_once_per_hand: bool = False
    path_pattern: str = UPLOAD_PATH_PATTERN


@dataclass(frozen=True)
class Model:
    """A table definition: its layer, upstream tables and transformation function."""

    layer: str
    inputs: tuple[str, ...]
    rows: Callable[..., DataFrame]
    # Key column used to replace rows during an incremental refresh.
    key: str = "hand_id"

    def compute(self, tables: Mapping[str, DataFrame], rules: BuildConfig) -> DataFrame:
        """Compute the model from its inputs in `tables`."""
        return self.rows(rules, *(tables[name] for name in self.inputs))


def _deduplicate_staged(
    hands: DataFrame, actions: DataFrame, results: DataFrame
) -> list[DataFrame]:
    return [
        staging.deduplicate_staged_hands(hands),
        actions,
        staging.deduplicate_staged_results(results),
    ]


def _build_hand_events(rules: BuildConfig, events: DataFrame) -> DataFrame:
    return staging.stage_hand_events(events, rules.max_gap_seconds, rules.start_rule)


def _build_player_stats(
    rules: BuildConfig, hands: DataFrame, *per_player: DataFrame
) -> DataFrame:
    hands = staging.deduplicate_staged_hands(hands)
    counts = mart.aggregate_player_stats(hands, *per_player, rules.profit_once_per_hand)
    return mart.compute_player_ratios(counts)


_SOURCE = ("raw_events",)
_EVENTS = ("stg_hand_events",)
_STAGING_TABLES = ("stg_hands", "stg_player_actions", "stg_hand_results")

# In topological order: every model is listed after its dependencies.
MODELS = {
    "stg_hand_events": Model(STAGING, _SOURCE, _build_hand_events),
    "stg_hands": Model(STAGING, _EVENTS, lambda _, events: staging.stage_hands(events)),
    "stg_player_actions": Model(
        STAGING, _EVENTS, lambda _, events: staging.stage_player_actions(events)
    ),
    "stg_hand_results": Model(
        STAGING, _SOURCE, lambda _, events: staging.stage_hand_results(events)
    ),
    "int_hand_streets": Model(
        INTERMEDIATE,
        (*_EVENTS, "stg_player_actions"),
        lambda _, *inputs: summarise_streets(*inputs),
    ),
    "int_player_actions": Model(
        INTERMEDIATE,
        ("stg_player_actions",),
        lambda _, actions: flag_player_streets(actions),
    ),
    "int_player_hands": Model(
        INTERMEDIATE,
        _STAGING_TABLES,
        lambda _, *staged: describe_player_hands(*_deduplicate_staged(*staged)),
    ),
    "int_hands": Model(
        INTERMEDIATE,
        _STAGING_TABLES,
        lambda _, *staged: summarise_hands(*_deduplicate_staged(*staged)),
    ),
    "mart_player_stats": Model(
        MART,
        ("stg_hands", "int_player_actions", "int_player_hands"),
        _build_player_stats,
        "player_id",
    ),
}
LAYER_BY_TABLE = {"raw_events": SOURCE} | {
    name: model.layer for name, model in MODELS.items()
}


def model_table(warehouse: Warehouse, name: str) -> Table | KeyedTable:
    """Return the warehouse table for the named source or model."""
    if name not in MODELS:
        return warehouse.table(LAYER_BY_TABLE[name], name)
    return warehouse.keyed_table(LAYER_BY_TABLE[name], name, [MODELS[name].key])


def get_model_and_downstream(name: str) -> list[str]:
    """Return the named model and all of its transitive dependants, in topological order."""
    selected = {name}
    for model_name, model in MODELS.items():
        if selected & set(model.inputs):
            selected.add(model_name)
    return [model_name for model_name in MODELS if model_name in selected]


def drop_lineage_columns(df: DataFrame) -> DataFrame:
    """Drop the columns that only trace a row back to its source event."""
    return df.drop("raw_json", *staging.LINEAGE_COLUMNS)


class Build:
    """A numbered warehouse build, which may span several runs.

    Each table write is labelled with the build number, so a committed write marks the table as
    complete. With `resume`, the latest build continues: completed tables are skipped, while
    partially written tables and those from older builds are rewritten.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        rules: BuildConfig | None = None,
        resume: bool = False,
    ):
        self.warehouse = warehouse
        self.rules = rules or BuildConfig()
        self.tables: dict[str, DataFrame] = {}
        self.written: list[str] = []

        builds_dir = f"{warehouse.root}/_builds"
        build_names = files.list_child_names(warehouse.spark, builds_dir)
        latest_build = max(
            (int(name) for name in build_names if name.isdigit()), default=0
        )
        build_number = latest_build if resume and latest_build else latest_build + 1
        files.make_folder(warehouse.spark, f"{builds_dir}/{build_number}")
        self._label = f"build{build_number}"

    def load_source(self, landing_dir: str | None) -> DataFrame:
        """Overwrite the source table with the events in the landing directory and return them.

        If `landing_dir` is None, use the existing table, e.g. when a streaming job maintains it.
        """
        spark = self.warehouse.spark
        path_pattern = self.rules.path_pattern
        if landing_dir is None:
            self.tables["raw_events"] = self.warehouse.table(
                SOURCE, "raw_events"
            ).read()
        else:
            self._write(
                raw_events=lambda: parse_files(
                    read_landing(spark, landing_dir, path_pattern)
                )
            )
            warn_of_unknown_captures(self.tables["raw_events"])
        return with_event_id(self.tables["raw_events"])

    def write_models(self, events: DataFrame, names: Iterable[str] = MODELS) -> None:
        """Write the named models from an event log. Other models are read from storage."""
        pending = list(names)
        while pending:
            ready = [
                name for name in pending if not set(MODELS[name].inputs) & set(pending)
            ]
            self._write_side_by_side(ready, events)
            pending = [name for name in pending if name not in ready]

    def run_tests(self) -> QualityReport:
        """Run the data quality tests for the tables built so far and write the report."""
        suites = {name: SUITES[name] for name in self.tables}
        return run_suites(
            suites, self.tables, self.warehouse.table(QUALITY, "build_tests")
        )

    def count_rows(self) -> DataFrame:
        """Return the `model` name, `layer` and stored `row_count` of each table built so far."""
        counts = (
            df.agg(
                *named_exprs(
                    model=f"'{name}'",
                    layer=f"'{LAYER_BY_TABLE[name]}'",
                    row_count="count(*)",
                )
            )
            for name, df in self.tables.items()
        )
        return reduce(DataFrame.union, counts)

    def _write_side_by_side(self, names: list[str], events: DataFrame) -> None:
        """Write independent models concurrently, sizing parallelism for the largest input."""
        spark = self.warehouse.spark
        inputs = self._inputs(names, events)
        row_counts = run_concurrently(spark, [df.count for df in inputs.values()])
        models = {
            name: partial(MODELS[name].compute, inputs, self.rules) for name in names
        }
        with small_tasks(spark, max(row_counts, default=0)):
            self._write(**models)

    def _inputs(self, names: list[str], events: DataFrame) -> dict[str, DataFrame]:
        """Return the input tables of the named models, skipping models that are complete."""
        get_table = partial(model_table, self.warehouse)
        pending = (name for name in names if not get_table(name).holds(self._label))
        required = {
            input_name for name in pending for input_name in MODELS[name].inputs
        }
        loaded = {**self.tables, "raw_events": events}
        return {
            name: loaded[name] if name in loaded else get_table(name).read()
            for name in required
        }

    def _write(self, **models: Callable[[], DataFrame]) -> None:
        """Write independent tables concurrently."""
        writes = [
            partial(self._write_one, name, compute_fn)
            for name, compute_fn in models.items()
        ]
        self.tables.update(zip(models, run_concurrently(self.warehouse.spark, writes)))

    def _write_one(self, name: str, compute_fn: Callable[[], DataFrame]) -> DataFrame:
        table = model_table(self.warehouse, name)
        if table.holds(self._label):
            logger.info("%s is complete already", name)
            return table.read()
        written_df = table.replace(compute_fn(), self._label)
        self.written.append(name)
        logger.info("wrote %s", name)
        return written_df


def full_refresh(
    spark: SparkSession,
    landing_dir: str | None,
    warehouse_dir: str,
    rules: BuildConfig | None = None,
    resume: bool = False,
) -> QualityReport:
    """Build and test the source table and all nine models from a directory of JSON event files.

    Test failures do not abort the build; they are listed in the returned report.
    """
    build = Build(Warehouse(spark, warehouse_dir), rules, resume)
    build.write_models(build.load_source(landing_dir))
    return build.run_tests()


def rebuild_downstream(
    warehouse: Warehouse, start: str, events: DataFrame, rules: BuildConfig
) -> DataFrame:
    """Rebuild only `start` and its downstream models, and return change counts for every model."""
    before = {
        name: drop_lineage_columns(model_table(warehouse, name).read())
        for name in MODELS
    }
    build = Build(warehouse, rules)
    build.write_models(events, get_model_and_downstream(start))

    def summarise_changes(name: str) -> DataFrame:
        if rebuilt := name in build.written:
            after = drop_lineage_columns(build.tables[name])
            counts = count_differences(before[name], after, MODELS[name].key)
        else:
            counts = before[name].agg(
                *named_exprs(rows_before="count(*)", rows_after="count(*)"),
                *named_exprs(rows_added="0L", rows_removed="0L"),
            )
        return counts.selectExpr(f"'{name}' AS model", f"{rebuilt} AS rebuilt", "*")

    reports = run_concurrently(
        warehouse.spark, [partial(summarise_changes, name) for name in MODELS]
    )
    return reduce(DataFrame.union, reports)


def read_stored_tables(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Read the source and model tables that exist in the warehouse, keyed by name."""
    tables = {name: model_table(warehouse, name) for name in LAYER_BY_TABLE}
    return {name: table.read() for name, table in tables.items() if table.exists()}


def export_staged(warehouse: Warehouse, data_dir: str) -> None:
    """Export the staged hands, actions and results to a new data directory as job inputs."""
    staged = _deduplicate_staged(
        *(model_table(warehouse, name).read() for name in _STAGING_TABLES)
    )
    for name, df in zip(("hands", "player_actions", "hand_results"), staged):
        df.write.parquet(f"{data_dir}/{name}.parquet")
