"""Live tables built from the staging tables: player styles and hand settlement.

Spark keeps the aggregates in its state store and emits the full updated row for each key in a
batch, so replaying a batch upserts the same rows again.
"""

from pyspark.sql import DataFrame

from handmill.functions.actions import AGGRESSIVE, CALL, PLAY_ORDER, PREFLOP, VOLUNTARY
from handmill.functions.arithmetic import rounded_ratio
from handmill.functions.columns import named_exprs, only_if
from handmill.streaming.live_table import LiveTable

# A street (betting round) only has this many actions if it contains duplicates.
_ACTIONS_PER_RUN = 4096


class PlayerStyles(LiveTable):
    """Per-player hand counts and VPIP, preflop raise (PFR) and aggression statistics."""

    name = "player_styles"
    inputs = ("player_actions",)
    columns = ("hand_id", "event_timestamp", *PLAY_ORDER, "player_id", "action_name")
    key = ("player_id",)

    def transform(self, actions: DataFrame) -> DataFrame:
        """Aggregate by player, counting every action but each hand-level fact only once."""
        player_actions = actions.where("player_id IS NOT NULL")
        hands, vpip, pfr = (
            f"count_if(fact = '{f}')" for f in ("played", "entered", "raised")
        )
        return (
            player_actions.unionByName(
                _deduplicate_player_facts(player_actions), allowMissingColumns=True
            )
            .groupBy("player_id")
            .agg(
                *named_exprs(
                    total_hands=hands,
                    vpip_hands=vpip,
                    pfr_hands=pfr,
                    aggressive_actions=f"count_if({AGGRESSIVE})",
                    passive_actions=f"count_if({CALL})",
                    vpip_ratio=rounded_ratio(vpip, hands),
                    pfr_ratio=rounded_ratio(pfr, hands),
                    last_action_at="max(event_timestamp)",
                )
            )
        )

    def apply(self, batch: DataFrame, label: str) -> None:
        """Upsert the updated players. Never skipped, as the batch must run to commit its state."""
        self.table.upsert(batch)


def _deduplicate_player_facts(actions: DataFrame) -> DataFrame:
    """Emit each 'played', 'entered' or 'raised' fact once per player and hand across all batches.

    Streaming deduplication cannot drop rows before the shuffle. To limit skew, facts from oversized
    streets are first deduplicated within `action_order` buckets, which are spread across tasks.
    """
    entered_expr = only_if(f"{PREFLOP} AND {VOLUNTARY}", "'entered'")
    raised_expr = only_if(f"{PREFLOP} AND {AGGRESSIVE}", "'raised'")
    facts = actions.selectExpr(
        "player_id",
        "hand_id",
        f"explode(array('played', {entered_expr}, {raised_expr})) AS fact",
        f"action_order div {_ACTIONS_PER_RUN} AS run",
    ).where("fact IS NOT NULL")
    partially_deduplicated = facts.where("run = 0").union(
        facts.where("run <> 0").dropDuplicates()
    )
    return partially_deduplicated.drop("run").dropDuplicates()


class HandSettlement(LiveTable):
    """Settlement status and payouts for each hand seen in the hand or result stream."""

    name = "hand_settlement"
    inputs = ("hands", "hand_results")
    key = ("hand_id",)

    def transform(self, hands: DataFrame, results: DataFrame) -> DataFrame:
        """Aggregate both streams by hand. Unlike a join, this also emits rows awaiting a match."""
        hand_details = hands.select("hand_id", "start_timestamp", "game_type")
        payouts = results.selectExpr(
            "hand_id", "struct(player_id, reward_chip) AS payout"
        )
        # `collect_set` deduplicates payouts and stays small because a hand has few players.
        aggregated = (
            hand_details.unionByName(payouts, allowMissingColumns=True)
            .groupBy("hand_id")
            .agg(
                *named_exprs(
                    start_timestamp="max(start_timestamp)",
                    game_type="max(game_type)",
                    rewards="collect_set(payout).reward_chip",
                )
            )
        )
        status_expr = """
            CASE WHEN start_timestamp IS NULL THEN 'awaiting_hand'
                 WHEN array_size(rewards) = 0 THEN 'awaiting_results'
                 ELSE 'settled'
            END"""
        return aggregated.selectExpr(
            "hand_id",
            f"{status_expr} AS status",
            "start_timestamp",
            "game_type",
            "bigint(array_size(rewards)) AS players",
            "bigint(array_size(filter(rewards, chips -> chips > 0))) AS winners",
            "aggregate(rewards, bigint(NULL), (a, b) -> coalesce(a + b, a, b)) AS final_pot",
        )

    def apply(self, batch: DataFrame, label: str) -> None:
        """Upsert the updated hands. Never skipped, as the batch must run to commit its state."""
        self.table.upsert(batch)
