"""Run ad hoc SQL against named tables and return one JSON object per row."""

import logging
from collections.abc import Iterator, Mapping

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from handmill.functions.columns import literal
from handmill.storage.table import Table

logger = logging.getLogger(__name__)

NO_ROWS_MESSAGE = "No rows available."

_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
_ROW_JSON = f"""to_json(struct(*), map(
    'ignoreNullFields', 'false',
    'timestampNTZFormat', {literal(_TIMESTAMP_FORMAT)},
    'timestampFormat', {literal(_TIMESTAMP_FORMAT + "XXX")})) AS row_json"""


def run_query(
    spark: SparkSession, query: str, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Run any SQL statement unmodified, with `tables` registered as temporary views.

    The views exist only while Spark resolves the statement. Shadowed views are restored afterwards.
    """
    shadowed_views = {
        name: spark.table(name)
        for name in tables
        if spark.catalog.tableExists(name) and spark.catalog.getTable(name).isTemporary
    }
    try:
        for name, df in tables.items():
            df.createOrReplaceTempView(name)
        return spark.sql(query)
    finally:
        for name in tables:
            spark.catalog.dropTempView(name)
        for name, df in shadowed_views.items():
            df.createTempView(name)


def export_json(df: DataFrame, target: Table, *keep_cols: str) -> DataFrame:
    """Overwrite `target` with `keep_cols` and each row as `row_json`, including null fields."""
    exported_df = target.replace(df.selectExpr(*keep_cols, _ROW_JSON))
    if exported_df.isEmpty():
        logger.warning(NO_ROWS_MESSAGE)
    return exported_df


def run_and_export(
    spark: SparkSession, statement: str, tables: Mapping[str, DataFrame], target: Table
) -> DataFrame:
    """Run a statement, export the result, and return each `row_json` with `status` 'rows'.

    An empty result returns one 'no_rows' row, and a Spark error one 'failed' row. Both are logged.
    """
    try:
        result_df = run_query(spark, statement, tables)
        exported_df = export_json(
            result_df if result_df.columns else spark.range(0), target
        )
    except PySparkException as error:
        logger.error("the statement failed: %s", error)
        return spark.sql("SELECT 'failed' AS status, string(NULL) AS row_json")
    if exported_df.isEmpty():
        return spark.sql("SELECT 'no_rows' AS status, string(NULL) AS row_json")
    return exported_df.selectExpr("'rows' AS status", "row_json")


def iter_json_lines(df: DataFrame) -> Iterator[str]:
    """Yield JSON lines for display, one partition at a time, or `NO_ROWS_MESSAGE` if empty."""
    lines = (row.row_json for row in df.selectExpr(_ROW_JSON).toLocalIterator())
    yield next(lines, NO_ROWS_MESSAGE)
    yield from lines
