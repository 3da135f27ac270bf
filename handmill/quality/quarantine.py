"""Quarantine all rows of invalid hands so that downstream models only receive valid hands."""

from functools import partial, reduce

from pyspark.sql import DataFrame

from handmill.analytics.audits import audit_betting, audit_cards, reconcile_pots
from handmill.analytics.showdowns import evaluate_showdowns
from handmill.functions.cards import cards_text
from handmill.functions.columns import literal, named_exprs, only_if
from handmill.operators.salting import salted_join
from handmill.quality.checks import RowCheck
from handmill.quality.keys import find_key_violations
from handmill.quality.suites import SUITES
from handmill.session import run_concurrently
from handmill.sources.inputs import deduplicate_hands, deduplicate_results
from handmill.storage.scratch import materialize
from handmill.storage.warehouse import ACCEPTED, QUARANTINE, Warehouse

# Salts that spread one hand's rows across tasks. Only actions can be skewed enough to need one.
_SALT_EXPR_BY_TABLE = {
    "hands": "0",
    "player_actions": "action_order DIV 1000",
    "hand_results": "0",
}


def find_invalid_hands(
    hands: DataFrame, actions: DataFrame, results: DataFrame
) -> DataFrame:
    """Return each hand that fails an audit or a declared check, with its sorted `reasons`."""
    staging_tables = {
        "stg_hands": hands,
        "stg_player_actions": actions,
        "stg_hand_results": results.select(
            "*", *named_exprs(hole_cards_str=cards_text("hole_cards"))
        ),
    }
    checked_dfs = (
        df.selectExpr(
            "hand_id",
            f"{1 << index} AS table_bit",
            f"{_failure_condition(name)} AS fails",
        )
        for index, (name, df) in enumerate(staging_tables.items())
    )
    by_hand = reduce(DataFrame.union, checked_dfs).groupBy("hand_id")
    summary_df = by_hand.agg(
        *named_exprs(fails="bool_or(fails)", tables="bit_count(bit_or(table_bit))")
    )
    failure_dfs = [
        _explode_failure_reasons(audit_betting(actions), betting="true"),
        _explode_failure_reasons(audit_cards(hands, results), cards="true"),
        _explode_failure_reasons(
            summary_df,
            declared_test="fails",
            incomplete=f"tables < {len(staging_tables)}",
        ),
        _explode_failure_reasons(
            reconcile_pots(actions, results), pot="status <> 'ok'"
        ),
        _explode_failure_reasons(evaluate_showdowns(hands, results), rank="mismatch"),
        _explode_failure_reasons(
            find_key_violations(hands, actions, results),
            seating="problem = 'not_seated'",
        ),
    ]
    return (
        reduce(DataFrame.union, failure_dfs)
        .groupBy("hand_id")
        .agg(*named_exprs(reasons="sort_array(collect_set(reason))"))
        .where("array_size(reasons) > 0")
    )


def quarantine_hands(
    hands: DataFrame, actions: DataFrame, results: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Overwrite the three tables in the accepted and quarantine layers; return a per-hand report.

    Duplicate rows are stored once and are not failures. Quarantined rows include their `reasons`.
    """
    invalid_hands = materialize(find_invalid_hands(hands, actions, results))

    def split_and_write(name: str, df: DataFrame) -> DataFrame:
        flagged_df = materialize(
            salted_join(
                df, invalid_hands, ["hand_id"], [_SALT_EXPR_BY_TABLE[name]], "left"
            )
        )
        valid_df = flagged_df.where("reasons IS NULL").drop("reasons")
        accepted_df = warehouse.table(ACCEPTED, name).replace(valid_df)
        quarantined_df = warehouse.table(QUARANTINE, name).replace(
            flagged_df.where("reasons IS NOT NULL")
        )
        stored_df = accepted_df.unionByName(quarantined_df, allowMissingColumns=True)
        return stored_df.selectExpr(
            "hand_id", "reasons", f"{literal(name)} AS table_name"
        )

    tables = zip(
        _SALT_EXPR_BY_TABLE,
        [deduplicate_hands(hands), actions, deduplicate_results(results)],
    )
    stored_dfs = run_concurrently(
        warehouse.spark, [partial(split_and_write, *table) for table in tables]
    )
    return (
        reduce(DataFrame.union, stored_dfs)
        .groupBy(
            "hand_id",
            *named_exprs(
                destination=f"nvl2(reasons, '{QUARANTINE}', '{ACCEPTED}')",
                reasons="nvl(reasons, array())",
            ),
        )
        .agg(
            *named_exprs(
                hand_rows="count_if(table_name = 'hands')",
                action_rows="count_if(table_name = 'player_actions')",
                result_rows="count_if(table_name = 'hand_results')",
            )
        )
    )


def _explode_failure_reasons(df: DataFrame, **conditions: str) -> DataFrame:
    """Emit `hand_id` and `reason` per row and condition: its name if it is true, else null."""
    reason_exprs = ", ".join(
        only_if(condition, literal(name)) for name, condition in conditions.items()
    )
    return df.selectExpr("hand_id", f"explode(array({reason_exprs})) AS reason")


def _failure_condition(model: str) -> str:
    return " OR ".join(
        f"({check.fails})" for check in SUITES[model] if isinstance(check, RowCheck)
    )
