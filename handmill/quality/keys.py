"""Detect duplicate keys and orphan rows across the staged tables."""

from pyspark.sql import DataFrame

from handmill.functions.columns import named_exprs, only_if

_VIOLATION_COLUMNS = ("problem", "table_name", "hand_id", "player_id", "row_count")


def find_key_violations(
    hands: DataFrame, actions: DataFrame, results: DataFrame
) -> DataFrame:
    """Return one row per violation type, table, hand and player. Do not deduplicate the inputs.

    'duplicate' marks a duplicate key, 'no_hand' a hand missing from `hands`, and 'not_seated' a
    player missing from the hand's seat list. Each table is aggregated by key before any join.
    """
    hand_keys = hands.groupBy("hand_id").agg(
        *named_exprs(copies="count(*)", seat_user_ids="first(seat_user_ids)")
    )
    duplicate_hands = hand_keys.where("copies > 1").selectExpr(
        "'duplicate'", "'hands'", "hand_id", "bigint(NULL)", "copies"
    )

    player_keys = (
        actions.selectExpr("'player_actions' AS table_name", "hand_id", "player_id")
        .union(results.selectExpr("'hand_results'", "hand_id", "player_id"))
        .groupBy("table_name", "hand_id", "player_id")
        .count()
        .join(hand_keys, "hand_id", "left")
    )
    is_seated = "coalesce(array_contains(seat_user_ids, player_id), false)"
    violation_exprs = [
        only_if("table_name = 'hand_results' AND count > 1", "'duplicate'"),
        only_if("copies IS NULL", "'no_hand'"),
        only_if(
            f"copies > 0 AND player_id IS NOT NULL AND NOT {is_seated}", "'not_seated'"
        ),
    ]
    player_violations = (
        player_keys.selectExpr(
            "*", f"explode(array({', '.join(violation_exprs)})) AS problem"
        )
        .where("problem IS NOT NULL")
        .groupBy(
            *_VIOLATION_COLUMNS[:3],
            *named_exprs(player_id=only_if("problem <> 'no_hand'", "player_id")),
        )
        .agg(*named_exprs(row_count="sum(count)"))
    )
    return player_violations.union(duplicate_hands.toDF(*_VIOLATION_COLUMNS))
