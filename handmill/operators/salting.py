"""Salted joins and aggregations that spread hot keys across tasks.

Each row's salt is a hash of its own columns, so it is deterministic across task retries. The other
side is replicated only to the salts that actually occur for a key: a rare key costs one row, and a
key with a third of all rows is spread over every shuffle partition. Both functions read `df`
twice, so it should be materialized or cheap to recompute. Key comparisons are null-safe.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from handmill.functions.columns import named_exprs
from handmill.session import get_shuffle_partitions

_SALT = "_salt"


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join `df` to a `lookup_df` with one row per key. `salt_cols` should vary within a key."""
    salted_df = _with_salt(df, salt_cols)
    replicated_df = _join_on_keys(
        salted_df.select(*keys, _SALT).distinct(), lookup_df, keys, "inner"
    )
    return _join_on_keys(salted_df, replicated_df, [*keys, _SALT], how).drop(_SALT)


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    having: str = "true",
    **aggregates: tuple[str, str],
) -> DataFrame:
    """Add group-level aggregates to each row and keep the groups that satisfy `having`.

    Each aggregate is a function (sum, min or max) and its argument, such as `size=("sum", "1")`.
    """
    salted_df = _with_salt(df, salt_cols)
    partials_df = salted_df.groupBy(*keys, _SALT).agg(
        *named_exprs(
            **{name: f"{func}({value})" for name, (func, value) in aggregates.items()}
        )
    )
    over_clause = f"OVER (PARTITION BY {', '.join(keys)})"
    merge_exprs = {
        name: f"{func}({name}) {over_clause}" for name, (func, _) in aggregates.items()
    }
    totals_df = partials_df.select(*keys, _SALT, *named_exprs(**merge_exprs)).where(
        having
    )
    # Force a sort-merge join: both sides grow with the input, but well-compressed files look small.
    return _join_on_keys(
        salted_df, totals_df.hint("merge"), [*keys, _SALT], "inner"
    ).drop(_SALT)


def _with_salt(df: DataFrame, salt_cols: Sequence[str]) -> DataFrame:
    num_salts = get_shuffle_partitions(df.sparkSession)
    return df.withColumn(
        _SALT, expr(f"pmod(xxhash64({', '.join(salt_cols)}), {num_salts})")
    )


def _join_on_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    key_aliases = {key: f"_right_{key}" for key in keys}
    join_condition = " AND ".join(
        f"{key} <=> {alias}" for key, alias in key_aliases.items()
    )
    joined_df = left.join(
        right.withColumnsRenamed(key_aliases), expr(join_condition), how
    )
    return joined_df.drop(*key_aliases.values())
