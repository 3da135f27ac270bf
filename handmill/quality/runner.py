"""Run data quality checks, write the report, and trace failures to individual rows."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType

from handmill.functions.arithmetic import total
from handmill.functions.columns import literal, named_exprs, only_if
from handmill.quality.checks import (
    Check,
    ForeignKeyCheck,
    RowCheck,
    Tables,
    UniqueCheck,
)
from handmill.storage.table import Table

logger = logging.getLogger(__name__)


class ChecksFailed(Exception):
    """Raised when one or more data quality checks have failing rows."""


@dataclass(frozen=True)
class QualityReport:
    """The stored results of a data quality run and the names of the failed checks."""

    rows: DataFrame
    failed: tuple[str, ...]

    @property
    def passed(self) -> bool:
        """Whether every check passed."""
        return not self.failed

    def raise_on_failure(self) -> None:
        """Raise `ChecksFailed` if any check failed."""
        if self.failed:
            raise ChecksFailed(", ".join(self.failed))


def run_suites(
    suites: Mapping[str, Sequence[Check]], tables: Tables, report_table: Table
) -> QualityReport:
    """Validate each table named in `suites`, overwrite `report_table`, and log any failures.

    `tables` must also contain the parent tables referenced by foreign key checks.
    """
    counts_df = _union_by_name(
        [count_failures(model, checks, tables) for model, checks in suites.items()]
    )
    report_df = report_table.replace(
        counts_df.selectExpr("*", "failures = 0 AS passed").coalesce(1)
    )
    failed_df = report_df.where("NOT passed").selectExpr(
        "concat_ws('.', model, column_name, test)"
    )
    report = QualityReport(
        report_df, tuple(sorted(name for (name,) in failed_df.collect()))
    )
    if not report.passed:
        logger.warning(
            "%d data tests failed; see %s", len(report.failed), report_table.location
        )
    return report


def count_failures(model: str, checks: Sequence[Check], tables: Tables) -> DataFrame:
    """Return one row per check on `tables[model]` with its failure count, even if it is zero.

    All row checks share one scan and need no shuffle; all key checks share one shuffle.
    """
    row_checks = [check for check in checks if isinstance(check, RowCheck)]
    key_checks = [check for check in checks if not isinstance(check, RowCheck)]
    count_dfs = []
    if row_checks:
        count_dfs.append(
            _aggregate_failures(
                tables[model], {c: f"count_if({c.fails})" for c in row_checks}
            )
        )
    if key_checks:
        count_dfs.append(_count_key_failures(tables[model], key_checks, tables))
    return _union_by_name(count_dfs).selectExpr(f"{literal(model)} AS model", "*")


def failed_test_names(checks: Sequence[RowCheck]) -> str:
    """Build SQL listing a row's failed checks as sorted 'column:test,...'; '' for a valid row."""
    conditions = sorted(
        (f"{check.column_name}:{check.test}", check.fails) for check in checks
    )
    name_exprs = ", ".join(
        only_if(condition, literal(name)) for name, condition in conditions
    )
    return f"concat_ws(',', {name_exprs})"


def explode_failures(df: DataFrame, checks: Sequence[RowCheck]) -> DataFrame:
    """Emit each row once per failed check, with `column_name`, `test` and integer `bad_value`."""

    def build_failure_expr(check: RowCheck) -> str:
        is_integer = isinstance(df.schema[check.column_name].dataType, IntegralType)
        bad_value = (
            f"bigint({check.column_name if is_integer else 'NULL'}) AS bad_value"
        )
        return only_if(check.fails, _check_result_struct(check, bad_value))

    invalid_df = df.where(" OR ".join(f"({check.fails})" for check in checks))
    return invalid_df.selectExpr(
        "*", f"inline(array({', '.join(map(build_failure_expr, checks))}))"
    ).where("test IS NOT NULL")


def _count_key_failures(
    df: DataFrame, checks: Sequence[UniqueCheck | ForeignKeyCheck], tables: Tables
) -> DataFrame:
    """Count duplicate keys and orphaned rows, using one per-key aggregation for all checks."""
    key_dfs, failure_exprs = [], {}
    for check_number, check in enumerate(checks):
        check_filter = f"check_number = {check_number}"
        if isinstance(check, UniqueCheck):
            key_dfs.append(
                _select_check_keys(df.where(check.where), check.key, check_number)
            )
            failure_exprs[check] = f"count_if({check_filter} AND uses > 1)"
        else:
            child_df = df.where(f"{check.column_name} IS NOT NULL")
            parent_df = check.parent_keys(tables)
            key_dfs.append(
                _select_check_keys(child_df, [check.column_name], check_number)
            )
            key_dfs.append(
                _select_check_keys(
                    parent_df, [check.column_name], check_number, of_parent=True
                )
            )
            failure_exprs[check] = total(
                only_if(f"{check_filter} AND NOT has_parent", "uses")
            )
    all_keys_df = _union_by_name(key_dfs)
    key_counts_df = all_keys_df.groupBy(*all_keys_df.drop("of_parent").columns).agg(
        *named_exprs(uses="count_if(NOT of_parent)", has_parent="bool_or(of_parent)")
    )
    return _aggregate_failures(key_counts_df, failure_exprs)


def _select_check_keys(
    df: DataFrame, key: Sequence[str], check_number: int, of_parent: bool = False
) -> DataFrame:
    return df.selectExpr(
        f"{check_number} AS check_number",
        f"{of_parent} AS of_parent",
        *(f"{column} AS key_{column}" for column in key),
    )


def _aggregate_failures(df: DataFrame, failure_exprs: Mapping[Check, str]) -> DataFrame:
    """Compute one aggregate per check and unpivot the result into one row per check."""
    counts_df = df.selectExpr(f"array({', '.join(failure_exprs.values())}) AS counts")
    structs = (
        _check_result_struct(check, f"counts[{i}] AS failures")
        for i, check in enumerate(failure_exprs)
    )
    return counts_df.selectExpr(f"inline(array({', '.join(structs)}))")


def _check_result_struct(check: Check, value_expr: str) -> str:
    name_exprs = (
        f"{literal(check.column_name)} AS column_name, {literal(check.test)} AS test"
    )
    return f"struct({name_exprs}, {value_expr})"


def _union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
