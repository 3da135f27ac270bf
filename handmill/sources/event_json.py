"""Parse event files, each containing one JSON array of events, with the declared schema.

The `files` argument is a batch or streaming DataFrame of file_id, capture_id, file_path and
file_text. A malformed file is rejected entirely, while an invalid value only nulls its own field
or array element.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from handmill.codes import EVENT_TYPE_NAMES
from handmill.functions.columns import decode, named_exprs, only_if, struct_of
from handmill.functions.times import from_epoch_ms
from handmill.sources.schema import (
    BIGINT_TYPE,
    BIGINT_ARRAY_TYPE,
    PAYLOAD_COLUMNS,
    PAYLOAD_FIELDS,
    RESULT_FIELDS,
    RESULTS_TYPE,
    Field,
)

HAS_JSON_EXTENSION = "endswith(file_path, '.json')"

# Disable two non-standard JSON extensions that Spark accepts by default.
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
# Populated by the parser when a value in an event does not match its declared type.
_CORRUPT_RECORD_FIELD = Field("_spoiled", "_spoiled", "string")


def _split_array_of_objects(text: str) -> str:
    """Build SQL that splits a JSON array of objects; null if invalid or followed by other content.

    Spark stops reading after the first complete value, so the text is wrapped in an outer array
    and followed by a sentinel that the parser only reaches if the text ends correctly. A single
    parse both validates and splits. A file is only reparsed if it contains a string that starts
    with a brace, which could be mistaken for an object.
    """
    sentinel = f"string(xxhash64({text}))"
    wrapped_json = f"concat('[', {text}, ',[', {sentinel}, ']]')"
    has_only_objects = f"""CASE
        WHEN NOT forall(get(parts, 0), raw -> startswith(raw, '{{')) THEN false
        WHEN contains({text}, '"{{') OR contains({text}, concat('"', chr(92), 'u007'))
            THEN forall(from_json({text}, 'array<struct<_: int>>'), event -> event IS NOT NULL)
        ELSE forall(get(parts, 0), raw -> raw IS NOT NULL) END"""
    is_complete = f"array_size(parts) = 2 AND get(parts, 1) = array({sentinel})"
    return f"""transform(array(from_json({wrapped_json}, 'array<array<string>>', {_STRICT_JSON_OPTIONS})),
        parts -> {only_if(f"{is_complete} AND {has_only_objects}", "parts[0]")})[0]"""


# A file's events as an array of JSON strings; null if the file is ignored or unreadable.
RAW_EVENTS = only_if(HAS_JSON_EXTENSION, _split_array_of_objects("file_text"))


def _json_type(fields: Iterable[Field]) -> str:
    """Build the DDL struct type that matches the fields' JSON paths."""
    field_types, nested_fields = {}, {}
    for field in fields:
        parent, _, key = field.path.rpartition(".")
        if parent:
            nested_fields.setdefault(parent, []).append(field._replace(path=key))
        elif field.type == RESULTS_TYPE:
            field_types[key] = f"array<{_json_type(RESULT_FIELDS)}>"
        else:
            field_types[key] = field.type
    field_types.update(
        {parent: _json_type(children) for parent, children in nested_fields.items()}
    )
    return f"struct<{', '.join(f'{key}: {data_type}' for key, data_type in field_types.items())}>"


def _try_cast_variant(variant: str, data_type: str) -> str:
    """Build SQL that casts a variant to `data_type`, with null for each mismatched value."""
    if data_type == BIGINT_TYPE:
        return only_if(f"schema_of_variant({variant}) = 'BIGINT'", f"bigint({variant})")
    array_expr = f"try_cast({variant} AS array<variant>)"
    if data_type == BIGINT_ARRAY_TYPE:
        return f"transform({array_expr}, number -> {_try_cast_variant('number', BIGINT_TYPE)})"
    field_exprs = (
        _try_cast_variant(f"variant_get(entry, '$.{f.path}')", f.type)
        for f in RESULT_FIELDS
    )
    is_object = "startswith(schema_of_variant(entry), 'OBJECT')"
    return f"transform({array_expr}, entry -> {only_if(is_object, struct_of(field_exprs))})"


def _payload_value(field: Field) -> str:
    """Build SQL that extracts a field from the parsed `event` struct.

    The typed parser discards an array at its first invalid element, so the rare events with any
    invalid value have their arrays reparsed element by element.
    """
    typed_expr = f"cast(event.{field.path} AS {field.type})"
    if field.type == BIGINT_TYPE:
        return typed_expr
    variant_expr = f"from_json(raw_json, '{_json_type([field._replace(type='variant')])}').{field.path}"
    fallback_expr = (
        f"cast({_try_cast_variant(variant_expr, field.type)} AS {field.type})"
    )
    return f"coalesce({only_if(f'event.{_CORRUPT_RECORD_FIELD.path} IS NOT NULL', fallback_expr)}, {typed_expr})"


def parse_event(raw_json: str, *columns: str) -> str:
    """Build SQL that parses the given payload columns into a struct with the original JSON keys."""
    fields = [field for field in PAYLOAD_FIELDS if field.column in columns]
    return f"from_json({raw_json}, '{_json_type(fields)}')"


def split_events(files: DataFrame) -> DataFrame:
    """Explode readable files into one row per event, with its index in the file and raw JSON."""
    return files.selectExpr(
        "file_id", "capture_id", f"posexplode({RAW_EVENTS}) AS (event_index, raw_json)"
    )


def with_event_time(events: DataFrame) -> DataFrame:
    """Add the UTC `event_timestamp` and the event type name, `api_type`."""
    return events.select(
        "*",
        *named_exprs(
            event_timestamp=from_epoch_ms("timestamp_ms"),
            api_type=decode("api_type_id", EVENT_TYPE_NAMES),
        ),
    )


def parse_files(files: DataFrame) -> DataFrame:
    """Parse files into source table rows: lineage, timestamp, type name, payload and raw JSON."""
    event_expr = f"""from_json(raw_json, '{_json_type([*PAYLOAD_FIELDS, _CORRUPT_RECORD_FIELD])}',
        map('columnNameOfCorruptRecord', '{_CORRUPT_RECORD_FIELD.path}'))"""
    parsed_df = split_events(files).select("*", *named_exprs(event=event_expr))
    payload_exprs = {field.column: _payload_value(field) for field in PAYLOAD_FIELDS}
    return with_event_time(
        parsed_df.select("*", *named_exprs(**payload_exprs))
    ).selectExpr(
        "file_id",
        "bigint(event_index) AS event_index",
        "capture_id",
        "event_timestamp",
        "api_type",
        *PAYLOAD_COLUMNS,
        "raw_json",
    )


def with_event_id(source_df: DataFrame) -> DataFrame:
    """Add `event_id` to source table rows; the models use it to break timestamp ties."""
    return source_df.selectExpr("*", "struct(file_id, event_index) AS event_id")
