"""Data quality check types and their factory functions.

A check is defined by a column, a test type and an optional row filter. It passes if it has no
failing rows. The factory functions accept multiple columns and return one check per column.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from handmill.functions.columns import is_in
from handmill.storage.scratch import materialize

Tables = Mapping[str, DataFrame]


@dataclass(frozen=True)
class RowCheck:
    """A row-level check; `fails` is a SQL predicate that matches invalid rows."""

    column_name: str
    test: str
    fails: str

    def failing_rows(self, df: DataFrame, tables: Tables) -> DataFrame:
        """Return the rows that fail the check."""
        return df.where(self.fails)


@dataclass(frozen=True)
class UniqueCheck:
    """A check that `key` is unique among the rows matching `where`."""

    key: tuple[str, ...]
    test: str
    where: str = "true"

    @property
    def column_name(self) -> str:
        """The comma-separated key columns, as shown in the report."""
        return ",".join(self.key)

    def failing_rows(self, df: DataFrame, tables: Tables) -> DataFrame:
        """Return each duplicate key with its `count`."""
        return df.where(self.where).groupBy(*self.key).count().where("count > 1")


@dataclass(frozen=True)
class ForeignKeyCheck:
    """A referential integrity check: every non-null value must exist in the parent column."""

    column_name: str
    parent: str
    parent_column: str
    test: str = "relationships"

    def parent_keys(self, tables: Tables) -> DataFrame:
        """Return the parent key column, aliased to the foreign key column's name."""
        return tables[self.parent].selectExpr(
            f"{self.parent_column} AS {self.column_name}"
        )

    def failing_rows(self, df: DataFrame, tables: Tables) -> DataFrame:
        """Return orphan rows, whose non-null key has no match in the parent table."""
        parents = materialize(self.parent_keys(tables).distinct())
        children = df.where(f"{self.column_name} IS NOT NULL")
        return children.join(parents, self.column_name, "left_anti")


Check = RowCheck | UniqueCheck | ForeignKeyCheck


def _build_row_checks(
    test_name: str, failure_template: str, columns: Iterable[str], where: str
) -> list[RowCheck]:
    return [
        RowCheck(
            c, test_name, f"({where}) AND ({failure_template.replace('{column}', c)})"
        )
        for c in columns
    ]


def not_null(*columns: str, where: str = "true") -> list[RowCheck]:
    """Require non-null values; empty arrays pass."""
    return _build_row_checks("not_null", "{column} IS NULL", columns, where)


def accepted_values(
    *columns: str, values: Iterable, where: str = "true"
) -> list[RowCheck]:
    """Require each value to be one of `values`; nulls pass."""
    return _build_row_checks(
        "accepted_values", f"NOT {is_in('{column}', values)}", columns, where
    )


def accepted_range(
    *columns: str, low: int, high: int, where: str = "true"
) -> list[RowCheck]:
    """Require values between `low` and `high`, inclusive; nulls pass."""
    return _build_row_checks(
        "accepted_range", f"{{column}} NOT BETWEEN {low} AND {high}", columns, where
    )


def positive_value(*columns: str, where: str = "true") -> list[RowCheck]:
    """Require values greater than 0; nulls fail."""
    return _build_row_checks(
        "positive_value", "({column} > 0) IS NOT TRUE", columns, where
    )


def positive_value_or_zero(*columns: str, where: str = "true") -> list[RowCheck]:
    """Require non-negative values; nulls fail."""
    return _build_row_checks(
        "positive_value_or_zero", "({column} >= 0) IS NOT TRUE", columns, where
    )


def expression_is_true(*, where: str = "true", **conditions: str) -> list[RowCheck]:
    """Require each column's SQL condition to hold; rows where it evaluates to null pass."""
    return [
        RowCheck(column, "expression_is_true", f"({where}) AND NOT ({condition})")
        for column, condition in conditions.items()
    ]


def unique(*columns: str) -> list[UniqueCheck]:
    """Require non-null values to be unique; each duplicated value counts as one failure."""
    return [
        UniqueCheck((column,), "unique", f"{column} IS NOT NULL") for column in columns
    ]


def unique_combination(*columns: str) -> list[UniqueCheck]:
    """Require a unique composite key, as one check; each duplicated key counts as one failure."""
    return [UniqueCheck(columns, "unique_combination")]


def relationships(
    *columns: str, to: str, field: str | None = None
) -> list[ForeignKeyCheck]:
    """Require non-null values to exist in `field` of table `to` (default: the same column name)."""
    return [ForeignKeyCheck(column, to, field or column) for column in columns]
