"""Select the top N rows per group without shuffling entire groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def top_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows of each group, with a 1-based row number in `rank_col`.

    Spark applies the limit in each task before the shuffle, so even a skewed group shuffles only
    `limit` rows per task. Entries of `order_by` may end in DESC.
    """
    window_spec = f"PARTITION BY {', '.join(group_by)} ORDER BY {', '.join(order_by)}"
    ranked_df = df.selectExpr("*", f"row_number() OVER ({window_spec}) AS {rank_col}")
    return ranked_df.where(f"{rank_col} <= {limit}")


def first_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(df, group_by, order_by, 1, "_rank").drop("_rank")
