"""Audit the load status of event files and monitor their JSON keys for schema drift."""

from pyspark.sql import DataFrame

from handmill.functions.columns import is_in, literal, named_exprs
from handmill.sources.event_json import (
    HAS_JSON_EXTENSION,
    RAW_EVENTS,
    parse_event,
    split_events,
)
from handmill.sources.schema import PAYLOAD_FIELDS
from handmill.storage.table import Table

_BEFORE_BRACE_IN_STRING = r':\s*"(?=\{|\\u007[bB])'


def build_load_report(files: DataFrame) -> DataFrame:
    """Return one row per file with its load status, event count and timestamp range.

    The status is 'ignored', 'empty', 'unreadable' or 'loaded'.
    """
    status_expr = rf"""
        CASE WHEN NOT {HAS_JSON_EXTENSION} THEN 'ignored'
             WHEN times IS NOT NULL THEN 'loaded'
             WHEN file_text RLIKE '[^ \t\r\n]' THEN 'unreadable'
             ELSE 'empty'
        END"""
    timestamps_expr = f"transform({RAW_EVENTS}, raw -> {parse_event('raw', 'timestamp_ms')}.timestamp)"
    parsed_df = files.selectExpr("*", f"{timestamps_expr} AS times")
    return parsed_df.select(
        "file_id",
        "file_path",
        *named_exprs(
            status=status_expr,
            events="bigint(coalesce(array_size(times), 0))",
            first_ms="array_min(times)",
            last_ms="array_max(times)",
        ),
    )


def audit_files(files: DataFrame, report: Table, quarantine: Table) -> DataFrame:
    """Write and return the load report, and quarantine unreadable files with their contents."""
    report_df = report.replace(build_load_report(files))
    quarantine.replace(
        files.join(report_df.where("status = 'unreadable'"), "file_id", "left_semi")
    )
    return report_df


def count_payload_keys(files: DataFrame) -> DataFrame:
    """Return the event count, timestamp range and `declared` flag per event type and JSON key path.

    Nested objects are flattened one level deep, as 'Parent.Child'; arrays are not flattened.
    """
    # Values are read as text, so prefix a space to strings that start with a brace to distinguish
    # them from objects.
    padded_json = f"regexp_replace(raw_json, {literal(_BEFORE_BRACE_IN_STRING)}, '$0 ')"
    parsed_df = (
        split_events(files)
        .select(
            *named_exprs(
                event=parse_event("raw_json", "timestamp_ms", "api_type_id"),
                members=f"from_json({padded_json}, 'map<string, string>')",
            )
        )
        .selectExpr("event.ApiTypeId AS api_type_id", "event.timestamp", "members")
    )
    child_paths = (
        "transform(json_object_keys(member.value), key -> member.key || '.' || key)"
    )
    key_paths = f"if(startswith(member.value, '{{'), {child_paths}, array(member.key))"
    # Each event type has only a few distinct key sets, so pre-aggregate before exploding them.
    key_sets_df = parsed_df.groupBy(
        "api_type_id",
        *named_exprs(
            paths=f"flatten(transform(map_entries(members), member -> {key_paths}))"
        ),
    ).agg(
        *named_exprs(
            events="count(*)", first_ms="min(timestamp)", last_ms="max(timestamp)"
        )
    )
    return (
        key_sets_df.selectExpr("*", "explode(array_distinct(paths)) AS key_path")
        .groupBy("api_type_id", "key_path")
        .agg(
            *named_exprs(
                events="sum(events)", first_ms="min(first_ms)", last_ms="max(last_ms)"
            )
        )
        .select(
            "*",
            *named_exprs(
                declared=is_in("key_path", (field.path for field in PAYLOAD_FIELDS))
            ),
        )
    )
