"""Builders for small test tables. Columns omitted from a row default to null."""

from collections import Counter
from collections.abc import Iterable
from datetime import datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from handmill import codes
from handmill.functions.cards import RANKS, SUITS
from handmill.sources.inputs import SCHEMAS

NOON = datetime(2024, 3, 10, 12)


def make_arrow_table(schema: str, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table. `schema` is a DDL string or the name of an input table."""
    spark_schema = StructType.fromDDL(SCHEMAS.get(schema, schema))
    records = [
        row if isinstance(row, dict) else dict(zip(spark_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(spark_schema))


def frame(spark: SparkSession, schema: str, rows: Iterable[dict | tuple]) -> DataFrame:
    """Build a DataFrame using `make_arrow_table`."""
    spark_schema = StructType.fromDDL(SCHEMAS.get(schema, schema))
    return spark.createDataFrame(make_arrow_table(schema, rows), spark_schema)


def cards(card_text: str) -> list[int]:
    return [
        RANKS.index(rank) * 4 + SUITS.index(suit) for rank, suit in card_text.split()
    ]


def deal(event_time_ms: int | None, **fields) -> dict:
    defaults = {"seat_user_ids": [11, 12, 13, -1, -1, -1], "bb": 100, "phase": 0}
    return {
        "timestamp_ms": event_time_ms,
        "api_type_id": codes.DEAL,
        **defaults,
        **fields,
    }


def make_action_event(event_time_ms: int, name: str = "CHECK", **fields) -> dict:
    action = {
        "action_type": codes.ACTION_NAMES.index(name),
        "seat_index": 0,
        "phase": 0,
    }
    return {
        "timestamp_ms": event_time_ms,
        "api_type_id": codes.ACTION,
        **action,
        **fields,
    }


def street(event_time_ms: int, phase: int, card_text: str, **fields) -> dict:
    street_fields = {"phase": phase, "community_cards": cards(card_text)}
    return {
        "timestamp_ms": event_time_ms,
        "api_type_id": codes.STREET_CARDS,
        **street_fields,
        **fields,
    }


def result(event_time_ms: int | None, hand_id: int | None, **fields) -> dict:
    return {
        "timestamp_ms": event_time_ms,
        "api_type_id": codes.RESULT,
        "hand_id": hand_id,
        **fields,
    }


def assign_event_ids(events: Iterable[dict], first_id: int = 0) -> list[dict]:
    """Assign sequential event IDs in input order. `capture_id` defaults to 1."""
    return [
        {"event_id": event_id, "capture_id": 1, "loaded_at": NOON, **event}
        for event_id, event in enumerate(events, first_id)
    ]


def make_events_df(
    spark: SparkSession, events: Iterable[dict], first_id: int = 0
) -> DataFrame:
    """Build an `api_events` DataFrame with IDs from `assign_event_ids`."""
    return frame(spark, "api_events", assign_event_ids(events, first_id))


def parse_betting_script(hand_id: int, script: str, **fields) -> list[dict]:
    """Parse a script like '1 RAISE 300, 2 CALL 200 / 1 BET 50, 2 FOLD' into staged actions."""
    rows, action_counts = [], Counter()
    for phase, phase_script in enumerate(script.split("/")):
        for player_id, action_name, *chips in map(str.split, phase_script.split(",")):
            action_counts[phase] += 1
            rows.append(
                {
                    "hand_id": hand_id,
                    "event_timestamp": NOON + timedelta(seconds=len(rows)),
                    "phase": phase,
                    "action_order": action_counts[phase],
                    "player_id": int(player_id),
                    "seat_index": (int(player_id) - 1) % codes.SEATS,
                    "action_name": action_name,
                    "bet_chip": int(*chips),
                    "bb": 100,
                    **fields,
                }
            )
    return rows


def make_hand(hand_id: int, seats: list | None = None, **fields) -> dict:
    """Build a staged tournament hand with the button on seat 0."""
    return {
        "hand_id": hand_id,
        "start_timestamp": NOON + timedelta(minutes=hand_id),
        "game_type": codes.TOURNAMENT,
        "seat_user_ids": seats,
        **{
            "button_seat": 0,
            "sb_seat": 1,
            "bb_seat": 2,
            "sb": 50,
            "bb": 100,
            "ante": 0,
        },
        **fields,
    }


def make_showdown_result(
    hand_id: int, player_id: int, card_text: str = "", **fields
) -> dict:
    """Build a staged result with the given hole cards."""
    return {
        "hand_id": hand_id,
        "player_id": player_id,
        "hole_cards": cards(card_text),
        **fields,
    }
