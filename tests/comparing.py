"""Compare Spark results with DuckDB query results, ignoring row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}')"
            )
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(actual_df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that columns, types and rows match the query, with a 1e-9 tolerance for doubles."""
    actual = actual_df.toArrow()
    expected = run_sql(query, data_dir)
    assert actual.column_names == expected.column_names
    assert [_format_type(f.type) for f in actual.schema] == [
        _format_type(f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(map(_values_match, actual_row, expected_row)), (
            actual_row,
            expected_row,
        )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in ascending order, optionally selecting only `columns`."""
    selected_df = df.select(*columns) if columns else df
    return [tuple(row) for row in selected_df.orderBy(*selected_df.columns).collect()]


def _format_type(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list<{_format_type(data_type.value_type)}>"
    if pa.types.is_struct(data_type):
        return str([(field.name, _format_type(field.type)) for field in data_type])
    return str(data_type)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        doubles = [value for value in row if isinstance(value, float)]
        return repr([value for value in row if not isinstance(value, float)]), doubles

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _values_match(found, expected) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-12)
    return found == expected
