"""Identify documents by a composite key and join operator results back to them."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, struct, xxhash64

from handmill.operators.ranking import first_per_group

# IDs may be null or duplicated, so the key combines the ID with a hash of the text.
DOCUMENT_KEY = ("doc_id", "text_hash")
TEXT_HASH = "xxhash64(text)"


def disable_broadcast(results: DataFrame) -> DataFrame:
    """Hint a sort-merge join: results grow with the corpus, even if they look small compressed."""
    return results.hint("merge")


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Add each field of `struct_expr` as a column, replacing any column with the same name."""
    temp_col = unique_column_prefix(df)
    return _flatten_struct(df.withColumn(temp_col, struct_expr), temp_col)


def join_document_results(
    docs: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join `results`, which must have one row per `DOCUMENT_KEY`, to the documents."""
    temp_col = unique_column_prefix(docs)
    value_cols = [name for name in results.columns if name not in DOCUMENT_KEY]
    nested_results = results.select(
        col("doc_id").alias(f"{temp_col}_id"),
        col("text_hash").alias(f"{temp_col}_hash"),
        struct(*value_cols).alias(temp_col),
    )
    join_condition = expr(f"doc_id <=> {temp_col}_id AND {TEXT_HASH} = {temp_col}_hash")
    joined = docs.join(disable_broadcast(nested_results), join_condition, how)
    return _flatten_struct(joined.drop(f"{temp_col}_id", f"{temp_col}_hash"), temp_col)


def join_and_deduplicate(
    df: DataFrame, results: DataFrame, order_by: str = "text_hash"
) -> DataFrame:
    """Deduplicate `df` on `DOCUMENT_KEY`, keeping the first row by `order_by`, and join `results`.

    Each task deduplicates locally first. Non-null keys let deduplication share the join's shuffle.
    """
    join_keys = ["id_hash", "text_hash"]
    id_hash = xxhash64("doc_id")
    deduplicated = first_per_group(
        df.withColumn("id_hash", id_hash), join_keys, [order_by]
    )
    keyed_results = results.withColumn("id_hash", id_hash).drop("doc_id")
    return deduplicated.join(disable_broadcast(keyed_results), join_keys).drop(
        "id_hash"
    )


def rewrite_texts(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame], output_col: str
) -> DataFrame:
    """Replace each document's `text` with the operator's `output_col`, without adding columns.

    If `n_chars` is present, it is recomputed for rows whose text changed.
    """
    result = operator(docs.select("doc_id", "text", struct("*").alias("document")))
    document = col("document").withField("text", col(output_col))
    if "n_chars" in docs.columns:
        n_chars = f"if({output_col} <=> document.text, document.n_chars, length({output_col}))"
        document = document.withField("n_chars", expr(n_chars))
    return result.select(document.alias("document")).select("document.*")


def _flatten_struct(df: DataFrame, struct_col: str) -> DataFrame:
    field_names = df.schema[struct_col].dataType.names
    return df.withColumns({name: col(struct_col)[name] for name in field_names}).drop(
        struct_col
    )


def unique_column_prefix(df: DataFrame) -> str:
    """Return a prefix that no column name in `df` starts with."""
    prefix = "_result"
    while any(column.lower().startswith(prefix) for column in df.columns):
        prefix += "_"
    return prefix
