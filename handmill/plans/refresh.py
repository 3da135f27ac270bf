"""Incrementally refresh an existing warehouse with late-arriving events."""

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame

from handmill.models import mart, staging
from handmill.models.segments import StartRule
from handmill.operators.salting import salted_join
from handmill.plans.build import MODELS, Build, BuildConfig, model_table
from handmill.plans.repair import HandIndex
from handmill.session import run_concurrently
from handmill.storage.scratch import materialize
from handmill.storage.warehouse import INTERMEDIATE, Warehouse

_STAGING_TABLES = ("stg_hands", "stg_player_actions")
_INTERMEDIATE_TABLES = tuple(
    name for name, model in MODELS.items() if model.layer == INTERMEDIATE
)


class IncrementalWarehouse:
    """Maintains the nine models and an index for finding the hands an event can affect."""

    def __init__(self, warehouse: Warehouse, rules: BuildConfig = BuildConfig()):
        if rules.start_rule is not StartRule.EVERY_DEAL:
            raise ValueError("the index can bound a hand only if every deal opens one")
        self.warehouse = warehouse
        self.rules = rules
        self._index = HandIndex(warehouse, "built_hands")

    def rebuild(self, events: DataFrame) -> None:
        """Rebuild all nine models and the index from an event log."""
        write_models = partial(Build(self.warehouse, self.rules).write_models, events)
        run_concurrently(
            self.warehouse.spark, [write_models, partial(self._index.rebuild, events)]
        )

    def refresh(self, events: DataFrame, late_events: DataFrame) -> None:
        """Replace the rows of the hands and players affected by late events.

        `events` must include `late_events`. Afterwards all tables match a full build, except
        `stg_hand_events`, where one late deal would renumber every later hand in its capture. The
        mart is written first, while the other tables still list the hands' previous players, so a
        refresh is safe to retry after a failure at any point.
        """
        affected_ids, affected_events = self._index.affected_by(late_events, events)
        staged = MODELS["stg_hand_events"].compute(
            {"raw_events": affected_events}, self.rules
        )
        updates = {
            "stg_hand_events": materialize(
                staged.join(affected_ids, "hand_id", "left_semi")
            )
        }
        # Results don't require a deal event, and those with a null hand_id form an extra key group.
        result_keys = affected_ids.union(
            self.warehouse.spark.sql("SELECT bigint(NULL)")
        )
        updates["stg_hand_results"] = materialize(
            salted_join(
                self._read("stg_hand_results"),
                result_keys,
                ["hand_id"],
                ["source_event_id"],
            )
            .unionByName(staging.stage_hand_results(late_events))
            .distinct()
        )
        for names in (_STAGING_TABLES, _INTERMEDIATE_TABLES):
            updates |= zip(names, self._each(names, partial(self._compute, updates)))

        self._refresh_mart(affected_ids, updates)

        def write_updates(name: str) -> None:
            keys = result_keys if name == "stg_hand_results" else affected_ids
            model_table(self.warehouse, name).replace_keys(keys, updates[name])

        self._each(
            ["stg_hand_results", *_STAGING_TABLES, *_INTERMEDIATE_TABLES], write_updates
        )

    def _refresh_mart(
        self, affected_ids: DataFrame, updates: dict[str, DataFrame]
    ) -> None:
        """Recompute full-history statistics for current and previous players of affected hands."""
        previous_actions = self._read("int_player_actions").join(
            affected_ids, "hand_id", "left_semi"
        )
        player_ids = previous_actions.union(updates["int_player_actions"]).select(
            "player_id"
        )
        affected_players = materialize(player_ids.distinct())

        def read_with_updates(name: str) -> DataFrame:
            return (
                self._read(name)
                .join(affected_ids, "hand_id", "left_anti")
                .unionByName(updates[name])
            )

        histories = (
            salted_join(
                read_with_updates(name), affected_players, ["player_id"], ["hand_id"]
            )
            for name in ("int_player_actions", "int_player_hands")
        )
        once_per_hand = self.rules.profit_once_per_hand
        counts = mart.aggregate_player_stats(
            read_with_updates("int_hands"), *histories, once_per_hand
        )
        stats_table = model_table(self.warehouse, "mart_player_stats")
        stats_table.replace_keys(affected_players, mart.compute_player_ratios(counts))

    def _compute(self, tables: dict[str, DataFrame], name: str) -> DataFrame:
        return materialize(MODELS[name].compute(tables, self.rules))

    def _read(self, name: str) -> DataFrame:
        return model_table(self.warehouse, name).read()

    def _each(self, names: Iterable[str], task: Callable[[str], object]) -> list:
        return run_concurrently(
            self.warehouse.spark, [partial(task, name) for name in names]
        )
