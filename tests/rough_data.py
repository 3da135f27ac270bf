"""Inject synthetic data quality issues into a copy of the tables for testing.

Table constraints still hold: keys stay unique except for exact duplicate rows, and required columns
stay non-null.
"""

import random
from collections import Counter
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from handmill.sources.inputs import SCHEMAS

_EDGE_CASE_NUMBERS = (-7, -2, -1, 0, 1, 3, 6, 52, 2**33)
_EDGE_CASE_LISTS = (
    [],
    [None],
    [-1, 48],
    [5, 5],
    [52, 0, 1],
    [8, None, 9, 10],
    [0, 1, 2, 3, 4, 5, 6],
)


def write_empty_tables(source_dir: str, output_dir: Path) -> None:
    for name in SCHEMAS:
        schema = pq.read_schema(f"{source_dir}/{name}.parquet")
        pq.write_table(schema.empty_table(), output_dir / f"{name}.parquet")


def write_dirty_tables(source_dir: str, output_dir: Path, seed: int = 0) -> None:
    corruptors = {
        "api_events": _corrupt_events,
        "event_files": _corrupt_files,
        "hands": _corrupt_hands,
        "player_actions": _corrupt_actions,
        "hand_results": _corrupt_results,
    }
    for name, corrupt in corruptors.items():
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        rng = random.Random(seed)
        rows = corrupt(table.to_pylist(), rng)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), output_dir / f"{name}.parquet"
        )


def _corrupt_fields(
    rows: list[dict], chance: random.Random, skip_columns: set[str], rate: float
) -> None:
    for row in rows:
        for column, value in row.items():
            if column in skip_columns or chance.random() > rate:
                continue
            choices = {
                int: _EDGE_CASE_NUMBERS,
                list: _EDGE_CASE_LISTS,
                str: ("fold", ""),
            }.get(type(value), ())
            row[column] = (
                chance.choice(choices) if choices and chance.random() < 0.5 else None
            )


def _corrupt_events(events: list[dict], chance: random.Random) -> list[dict]:
    events.sort(key=lambda event: (event["capture_id"], event["timestamp_ms"] or 0))
    hot_hand_id = next(event["hand_id"] for event in events if event["hand_id"])
    for prev_event, event in zip(events, events[1:]):
        if event["capture_id"] == prev_event["capture_id"] and chance.random() < 0.08:
            event["timestamp_ms"] = prev_event["timestamp_ms"]
        if event["hand_id"] and chance.random() < 0.3:
            event["hand_id"] = hot_hand_id
        if chance.random() < 0.01:
            event["loaded_at"] += timedelta(days=chance.randrange(1, 900))
        _corrupt_fields(event["results"] or [], chance, set(), 0.03)
    skip_columns = {"event_id", "capture_id", "loaded_at", "results"}
    _corrupt_fields(events, chance, skip_columns, 0.01)

    timestamped = [event for event in events if event["timestamp_ms"]]
    for event_type, n_duplicates in (
        (303, len(events) // 8),
        (304, len(events) // 3),
        (306, 9),
    ):
        original = chance.choice(
            [event for event in timestamped if event["api_type_id"] == event_type]
        )
        load_times = [
            event["loaded_at"] for event in chance.choices(timestamped, k=n_duplicates)
        ]
        events += [dict(original, loaded_at=load_time) for load_time in load_times]
    ids = chance.sample(range(-len(events), 2**40), len(events))
    return [dict(event, event_id=event_id) for event, event_id in zip(events, ids)]


def _corrupt_files(files: list[dict], chance: random.Random) -> list[dict]:
    valid_file = next(
        file for file in files if (file["file_text"] or "").endswith("}]")
    )
    paths = [
        "_a/.b/c.json",
        "../up.json",
        "/abs//x [1].json",
        "a:b/*{c}%20.json",
        "é/.json",
    ]
    texts = [
        " \n",
        "[1]",
        "[null]",
        '["{}"]',
        "[{}][{}]",
        "[{},]",
        "[{}, {}]",
        "null",
        "[[]]",
    ]
    extra_files = [dict(valid_file, file_path=path) for path in paths]
    extra_files += [
        dict(valid_file, file_path=f"t/{i}.json", file_text=text)
        for i, text in enumerate(texts)
    ]
    return files + [dict(file, file_id=-i) for i, file in enumerate(extra_files)]


def _corrupt_hands(hands: list[dict], chance: random.Random) -> list[dict]:
    hands = list({hand["hand_id"]: hand for hand in hands}.values())
    for hand in hands:
        if (seats := hand["seat_user_ids"]) and chance.random() < 0.1:
            seats[chance.randrange(len(seats))] = chance.choice([None, *seats])
    _corrupt_fields(hands, chance, {"hand_id", "start_timestamp", "game_type"}, 0.04)
    return hands + [hands[0]] * (len(hands) // 2)


def _corrupt_actions(actions: list[dict], chance: random.Random) -> list[dict]:
    _corrupt_fields(
        actions, chance, {"hand_id", "event_timestamp", "action_order"}, 0.03
    )
    hot_key = {
        "hand_id": actions[0]["hand_id"],
        "event_timestamp": actions[0]["event_timestamp"],
    }
    actions += [
        dict(chance.choice(actions[:40]), **hot_key) for _ in range(len(actions) // 2)
    ]
    action_counts = Counter()
    for action in actions:
        action_counts[action["hand_id"], action["phase"]] += 1
        action["action_order"] = action_counts[action["hand_id"], action["phase"]]
    return actions


def _corrupt_results(results: list[dict], chance: random.Random) -> list[dict]:
    results = list(
        {(row["hand_id"], row["player_id"]): row for row in results}.values()
    )
    _corrupt_fields(results, chance, {"hand_id", "player_id"}, 0.05)
    return results + [results[0]] * (len(results) // 2)
