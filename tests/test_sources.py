"""Test ingestion of JSON event files. The malformed files here are synthetic."""

import json
from datetime import datetime

from handmill.sources.audit import audit_files, count_payload_keys
from handmill.sources.event_json import parse_files
from handmill.sources.landing import (
    land_uploads,
    read_landing,
    warn_of_unknown_captures,
)
from handmill.sources.merge import merge_events
from tests.builders import NOON, frame, make_events_df, result
from tests.comparing import collect_sorted_rows

EVENT = {
    "timestamp": 1700000000123,
    "ApiTypeId": 306,
    "HandId": 2**40,
    "Note": 'ゑ "quoted" ]',
    "Results": [{"UserId": 5, "HoleCards": [48, -1], "RewardChip": 10}],
}


def make_event_files_df(spark, texts, paths=None):
    paths = paths or [f"a/{file_id}.json" for file_id in range(len(texts))]
    rows = [
        (file_id, 7, path, NOON, text)
        for file_id, (path, text) in enumerate(zip(paths, texts))
    ]
    return frame(spark, "event_files", rows)


def test_parsing_is_independent_of_whitespace_key_order_and_escaping(spark):
    texts = [
        json.dumps([EVENT], ensure_ascii=False),
        json.dumps([EVENT], indent=2, sort_keys=True),
    ]
    plain, indented = (
        parse_files(make_event_files_df(spark, texts)).drop("file_id").collect()
    )

    assert plain[:-1] == indented[:-1]
    assert json.loads(plain.raw_json) == json.loads(indented.raw_json) == EVENT
    assert plain.event_timestamp == datetime(2023, 11, 14, 22, 13, 20, 123000)
    assert (plain.api_type, plain.hand_id) == ("EVT_HAND_RESULTS", 2**40)
    assert plain.results == [(5, [48, -1], None, None, None, 10)]


def test_type_mismatch_nulls_only_affected_field(spark):
    event = {
        "Chip": "12",
        "BetChip": 1.5,
        "handid": 3,
        "Game": [1],
        "SeatUserIds": {"ApiTypeId": 1},
        "Progress": {"Phase": True, "Pot": 40},
        "Results": [
            {"UserId": "x", "HoleCards": ["As", 1], "RewardChip": 1},
            {"UserId": 2},
        ],
        "CommunityCards": [1, "x", {"SeatIndex": 9}],
        "ApiTypeId": 999,
    }
    (row,) = (
        parse_files(make_event_files_df(spark, [json.dumps([event])]))
        .drop("raw_json")
        .collect()
    )
    assert {name: value for name, value in row.asDict().items() if value} == {
        "capture_id": 7,
        "api_type_id": 999,
        "pot": 40,
        "community_cards": [1, None, None],
        "results": [
            (None, [None, 1], None, None, None, 1),
            (2, None, None, None, None, None),
        ],
    }


def test_invalid_array_element_does_not_affect_other_elements(spark):
    events = [
        {
            "SeatUserIds": [1, "2", 2**40, 1.5, 2**70, [6], None, True],
            "_spoiled": "theirs",
        },
        {
            "Player": {"HoleCards": ["As", 3]},
            "Results": [7, {"UserId": 5, "HoleCards": 1}, "{}"],
        },
        {"SeatUserIds": "[1]", "Player": 4, "Results": []},
    ]
    duplicate_key_json = '[{"Chip":"x","Results":[{"UserId":8,"a":1,"a":2}]}]'
    parsed_df = parse_files(
        make_event_files_df(spark, [json.dumps(events), duplicate_key_json])
    )
    assert collect_sorted_rows(
        parsed_df, "file_id", "event_index", "seat_user_ids", "hole_cards", "results"
    ) == [
        (0, 0, [1, None, 2**40, None, None, None, None, None], None, None),
        (0, 1, None, [None, 3], [None, (5, None, None, None, None, None), None]),
        (0, 2, None, None, []),
        (1, 0, None, None, [(8, None, None, None, None, None)]),
    ]


def test_audit_reports_all_files_and_quarantines_unreadable_files(spark, warehouse):
    unreadable = [
        '[{"timestamp":1},{"time',
        '{"timestamp":1}',
        "[{}] x",
        "[{}][{}]",
        "[{}],[{}]",
    ]
    unreadable += [
        "[{}]]",
        "[{},1]",
        "[null]",
        '["{}"]',
        "[{'a':1}]",
        '[{"a":NaN}]',
        "null",
        "\f",
    ]
    unreadable += [r'[{},"\u007b}"]', "[[]]"]
    readable = [
        " [ ] ",
        '[{"timestamp":9},{"timestamp":"1"},{"timestamp":4,"Note":"{x"}]\n',
    ]
    texts = ["[{}]", None, " \t\r\n", *readable, *unreadable]
    paths = ["a.JSON", *(f"{file_id}.json" for file_id in range(1, len(texts)))]
    quarantine = warehouse.table("quality", "quarantine")

    report_df = audit_files(
        make_event_files_df(spark, texts, paths),
        warehouse.table("quality", "r"),
        quarantine,
    )

    assert [row[2:] for row in collect_sorted_rows(report_df)] == [
        ("ignored", 0, None, None),
        *[("empty", 0, None, None)] * 2,
        ("loaded", 0, None, None),
        ("loaded", 3, 4, 9),
        *[("unreadable", 0, None, None)] * len(unreadable),
    ]
    assert [
        text
        for _, text in collect_sorted_rows(quarantine.read(), "file_id", "file_text")
    ] == unreadable


def test_landing_round_trips_files_and_prevents_path_traversal(spark, tmp_path):
    paths = ["../../up.json", "/_a/.b/_c.json", "x [1]/(2) *?.json", "a:b/ゑ%41.json"]
    paths.append("n" * 300 + ".json")
    files_df = make_event_files_df(
        spark, [f'["{path}"]\r\n' for path in paths] + ["[]"], [*paths, "x.json.tmp"]
    )
    landing_dir = tmp_path / "deep" / "landing zone"

    assert (
        land_uploads(files_df, str(landing_dir))
        == land_uploads(files_df, str(landing_dir))
        == 6
    )
    assert all(
        landing_dir in file.parents for file in tmp_path.rglob("*") if file.is_file()
    )
    columns = ("file_id", "capture_id", "file_text")
    assert (
        collect_sorted_rows(read_landing(spark, str(landing_dir)), *columns)
        == collect_sorted_rows(files_df, *columns)[:5]
    )


def test_filenames_without_ids_share_default_capture_id(spark, tmp_path, caplog):
    for name in ("monday.json", "tuesday.json"):
        (tmp_path / name).write_text("[{}]")
    first, second = collect_sorted_rows(
        read_landing(spark, str(tmp_path)), "capture_id", "file_id"
    )
    assert first[0] == second[0] == 0 and first[1] != second[1]
    warn_of_unknown_captures(read_landing(spark, str(tmp_path)))
    assert "name no capture" in caplog.text


def test_path_pattern_extracts_capture_id_from_any_part_of_path(spark, tmp_path):
    for name in ("monday.client4.json", "monday.client9.json"):
        (tmp_path / name).write_text("[{}]")
    files_df = read_landing(spark, str(tmp_path), path_pattern=r"client(\d+)\.json$")
    assert collect_sorted_rows(files_df, "capture_id") == [(4,), (9,)]


def test_payload_key_counts_flatten_objects_one_level(spark):
    event = {
        "Game": {"Ante": None, "Deep": {"x": 1}},
        "Empty": {},
        "Text": '{"a":1}',
        "chip": None,
    }
    key_counts_df = count_payload_keys(
        make_event_files_df(spark, [json.dumps([event, {"Results": [{"UserId": 1}]}])])
    )
    assert collect_sorted_rows(key_counts_df, "key_path", "declared") == [
        ("Game.Ante", True),
        ("Game.Deep", False),
        ("Results", True),
        ("Text", False),
        ("chip", False),
    ]


def test_duplicate_payload_keys_are_counted_once_per_event(spark):
    text = '[{"timestamp":11,"L":[{"a":1,"a":2}],"G":{"b":1,"b":2},"BetChip":3,"BetChip":4}]'
    key_counts_df = count_payload_keys(make_event_files_df(spark, [text]))
    assert collect_sorted_rows(key_counts_df, "key_path", "events", "first_ms") == [
        (path, 1, 11) for path in ("BetChip", "G.b", "L", "timestamp")
    ]


def test_merge_is_idempotent_and_distinguishes_nulls_empty_arrays_and_order(
    spark, warehouse
):
    boards = [None, [], [None], [1, 2], [2, 1]]
    events = [
        result(ms, 1, community_cards=board) for ms in (None, 5) for board in boards
    ]
    target = warehouse.table("source", "events")

    merge_events(target, make_events_df(spark, events[::2]))
    for _ in range(2):
        merge_events(
            target,
            make_events_df(spark, [*events, *events, dict(events[0], capture_id=2)]),
        )
        assert target.read().count() == len(events) + 1
