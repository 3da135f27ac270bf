"""Publish warehouse tables as SQL views and write a catalog of their columns."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from handmill.functions.columns import named_exprs
from handmill.models.mart import RATIO_DEFINITIONS
from handmill.models.meanings import get_column_description
from handmill.plans.build import (
    LAYER_BY_TABLE,
    MODELS,
    model_table,
    drop_lineage_columns,
)
from handmill.quality.suites import SUITES
from handmill.storage.warehouse import QUALITY, Warehouse

_COLUMN_SCHEMA = """
    table_name string, column_name string, ordinal int, data_type string, description string,
    formula string, tests array<string>"""


def register_tables(warehouse: Warehouse) -> dict[str, str]:
    """Make each stored table a view named like `mart.mart_player_stats`, and return the names.

    The views follow every later write that shares the session's catalog. A session with another
    catalog makes this call itself; nothing is rebuilt.
    """
    tables = {name: model_table(warehouse, name) for name in LAYER_BY_TABLE}
    return {name: table.publish() for name, table in tables.items() if table.exists()}


def write_catalog(warehouse: Warehouse) -> DataFrame:
    """Register the tables and write one row per model column with its description and tests."""
    spark = warehouse.spark
    views = {
        name: view
        for name, view in register_tables(warehouse).items()
        if name in MODELS
    }
    column_metadata = [
        (
            view,
            field.name,
            ordinal,
            field.dataType.simpleString(),
            get_column_description(name, field.name),
            _get_column_formula(name, field.name),
            sorted(
                check.test for check in SUITES[name] if check.column_name == field.name
            ),
        )
        for name, view in views.items()
        for ordinal, field in enumerate(
            drop_lineage_columns(spark.table(view)).schema, 1
        )
    ]
    row_counts = (
        spark.table(view).agg(
            *named_exprs(table_name=f"'{view}'", row_count="count(*)")
        )
        for view in views.values()
    )
    catalog = spark.createDataFrame(column_metadata, _COLUMN_SCHEMA).coalesce(1)
    catalog_with_counts = catalog.join(
        broadcast(reduce(DataFrame.union, row_counts)), "table_name"
    )
    return warehouse.table(QUALITY, "catalog").replace(catalog_with_counts)


def _get_column_formula(table: str, column: str) -> str | None:
    if table == "mart_player_stats" and column in RATIO_DEFINITIONS:
        return "/".join(RATIO_DEFINITIONS[column][1:])
    return None
