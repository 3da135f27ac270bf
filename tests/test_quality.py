"""Test each type of data quality check, its null handling, and the persisted report."""

import pytest

from handmill.quality import checks
from handmill.quality.runner import ChecksFailed, count_failures, run_suites
from handmill.quality.suites import SUITES
from tests.builders import frame
from tests.comparing import collect_sorted_rows


@pytest.fixture(scope="module")
def tables(spark):
    values = [(None, 1), (None, 1), (-1, 1), (0, None), (2, 1), (2, 2), (2, 2), (9, 0)]
    return {
        "child": frame(spark, "a bigint, b bigint", values),
        "parent": frame(spark, "id bigint", [(None,), (0,), (9,), (9,)]),
    }


def test_suites_define_190_uniquely_named_checks():
    names = {
        (model, c.column_name, c.test) for model, suite in SUITES.items() for c in suite
    }
    assert len(names) == sum(map(len, SUITES.values())) == 190


def test_batched_failure_counts_match_failing_rows_per_check(tables):
    cases = [
        (checks.not_null("a"), 2),
        (checks.not_null("b", where="a <> 0"), 0),
        (checks.accepted_values("a", values=[0, 2]), 2),
        (checks.accepted_range("a", low=0, high=9), 1),
        (checks.positive_value("a"), 4),
        (checks.positive_value_or_zero("a"), 3),
        (checks.expression_is_true(a="a BETWEEN 1 AND b"), 4),
        (checks.unique("a"), 1),
        (checks.unique_combination("a", "b"), 2),
        (checks.relationships("a", to="parent", field="id"), 4),
    ]
    expected = {check: failures for (check,), failures in cases}

    assert {
        c: c.failing_rows(tables["child"], tables).count() for c in expected
    } == expected
    assert collect_sorted_rows(
        count_failures("child", list(expected), tables)
    ) == sorted(
        ("child", check.column_name, check.test, failures)
        for check, failures in expected.items()
    )


def test_report_is_persisted_and_flags_failed_checks(tables, warehouse, caplog):
    report_table = warehouse.table("quality", "report")
    passing_checks = checks.accepted_range("a", low=-5, high=9)
    assert run_suites({"child": passing_checks}, tables, report_table).passed

    report = run_suites(
        {"child": passing_checks, "parent": checks.unique("id")}, tables, report_table
    )
    assert collect_sorted_rows(report_table.read(), "model", "passed") == [
        ("child", True),
        ("parent", False),
    ]
    assert "1 data tests failed" in caplog.text
    with pytest.raises(ChecksFailed, match="parent.id.unique"):
        report.raise_on_failure()
