"""Compare two versions of a table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, lit, struct, transform, xxhash64
from pyspark.sql.types import ArrayType, DataType, StructType

from handmill.functions.arithmetic import total
from handmill.functions.columns import named_exprs, struct_of
from handmill.storage.scratch import materialize


def compare_by_key(
    before: DataFrame, after: DataFrame, key: str, **before_columns: str
) -> DataFrame:
    """Return each key in either version, including null, with its `change` type and new values.

    New values are null for deleted keys. `before_columns` maps output aliases to columns of
    `before` to include as well.
    """
    value_struct = struct_of(column for column in after.columns if column != key)
    change_expr = """
        CASE WHEN old IS NULL THEN 'inserted'
             WHEN new IS NULL THEN 'deleted'
             WHEN old = new THEN 'unchanged'
             ELSE 'updated'
        END"""
    joined = before.select(*named_exprs(old_key=key, old=value_struct)).join(
        after.select(*named_exprs(new_key=key, new=value_struct)),
        F.expr("old_key <=> new_key"),
        "full",
    )
    before_exprs = {name: f"old.{column}" for name, column in before_columns.items()}
    return joined.select(
        *named_exprs(
            **{key: "nvl(old_key, new_key)"}, change=change_expr, **before_exprs
        ),
        "new.*",
    )


def count_differences(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Return one row with the before, after, added and removed row counts, including duplicates.

    The first pass shuffles only a summary per `key`: its row count in each version and a 128-bit
    checksum. This resolves keys that are unchanged or present in only one version. Rows for the
    remaining keys are then compared by value. Keys may be null or duplicated.
    """
    combined = before.selectExpr(
        f"struct({key}) AS key", "struct(*) AS row", "-1 AS side"
    ).union(after.selectExpr(f"struct({key})", "struct(*)", "1"))
    count_exprs = named_exprs(old="count_if(side < 0)", new="count_if(side > 0)")
    changed_keys = materialize(_find_changed_keys(combined, count_exprs))
    on_both_sides = "old > 0 AND new > 0"
    differences = changed_keys.where(f"NOT ({on_both_sides})").select("old", "new")
    if not (updated_keys := changed_keys.where(on_both_sides).select("key")).isEmpty():
        candidate_rows = combined.join(materialize(updated_keys), "key", "left_semi")
        value_counts = candidate_rows.groupBy("key", "row").agg(*count_exprs)
        differences = differences.union(value_counts.select("old", "new"))
    row_counts = combined.agg(*count_exprs).selectExpr("old", "new", "0L AS gained")
    return row_counts.union(differences.selectExpr("0L", "0L", "new - old")).agg(
        *named_exprs(
            rows_before=total("old"),
            rows_after=total("new"),
            rows_added=total("greatest(gained, 0)"),
            rows_removed=total("greatest(-gained, 0)"),
        )
    )


def _find_changed_keys(combined: DataFrame, count_exprs: list[Column]) -> DataFrame:
    """Return changed keys with their row counts. Hashes are summed to account for duplicates."""
    hash_inputs = _null_safe_hash_inputs(col("row"), combined.schema["row"].dataType)
    checksum_deltas = {
        name: F.sum(xxhash64(lit(name), *hash_inputs).cast("decimal(19)") * col("side"))
        for name in ("low", "high")
    }
    summaries = combined.groupBy("key").agg(
        *count_exprs, *(delta.alias(name) for name, delta in checksum_deltas.items())
    )
    return summaries.where("old != new OR low != 0 OR high != 0").drop(*checksum_deltas)


def _null_safe_hash_inputs(column: Column, data_type: DataType) -> list[Column]:
    """Return hash inputs with explicit null flags and array sizes, which Spark's hashes ignore."""
    if isinstance(data_type, StructType):
        hash_inputs = [
            expr
            for f in data_type
            for expr in _null_safe_hash_inputs(column[f.name], f.dataType)
        ]
    elif isinstance(data_type, ArrayType):
        elements = transform(
            column,
            lambda item: struct(*_null_safe_hash_inputs(item, data_type.elementType)),
        )
        hash_inputs = [array_size(column), elements]
    else:
        hash_inputs = [column]
    return [column.isNull(), *hash_inputs]
