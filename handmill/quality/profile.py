"""Column profiling, to surface data drift that the data quality tests do not cover."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    IntegralType,
    StringType,
    StructField,
    TimestampNTZType,
)

from handmill.functions.columns import literal
from handmill.functions.times import epoch_ms


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count, null count, and min and max `measure` for each table and column.

    The measure is the value for integers, the length for arrays and strings, and epoch
    milliseconds for timestamps. Each table is scanned once, without a shuffle.
    """
    profiles = (
        df.selectExpr(
            f"array({', '.join(map(_profile_expr, df.schema))}) AS columns"
        ).selectExpr(f"{literal(name)} AS table_name", "inline(columns)")
        for name, df in tables.items()
    )
    return reduce(DataFrame.union, profiles)


def _profile_expr(field: StructField) -> str:
    column = f"`{field.name}`"
    match field.dataType:
        case IntegralType():
            measure, value_expr = "value", column
        case ArrayType():
            measure = "length"
            value_expr = f"array_size({column})"
        case StringType():
            measure = "length"
            value_expr = f"length({column})"
        case TimestampNTZType():
            measure, value_expr = "epoch_ms", epoch_ms(column)
        case _:
            measure, value_expr = "none", "NULL"
    return f"""struct(
        {literal(field.name)} AS column_name, count(*) AS row_count,
        count_if({column} IS NULL) AS nulls, '{measure}' AS measure,
        min(bigint({value_expr})) AS least, max(bigint({value_expr})) AS greatest)"""
