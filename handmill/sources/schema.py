"""Event payload schema: column names, data types and JSON paths."""

from typing import NamedTuple

BIGINT_TYPE = "bigint"
BIGINT_ARRAY_TYPE = "array<bigint>"


class Field(NamedTuple):
    """A column and the dotted JSON path that it is read from."""

    column: str
    path: str
    type: str = BIGINT_TYPE


# Per-player fields of a result event. JSON keys match the client protocol.
RESULT_FIELDS = (
    Field("user_id", "UserId"),
    Field("hole_cards", "HoleCards", BIGINT_ARRAY_TYPE),
    Field("rank_type", "RankType"),
    Field("hand_ranking", "HandRanking"),
    Field("ranking", "Ranking"),
    Field("reward_chip", "RewardChip"),
)
RESULTS_TYPE = (
    f"array<struct<{', '.join(f'{f.column}: {f.type}' for f in RESULT_FIELDS)}>>"
)

# Event fields. JSON keys match the client protocol.
PAYLOAD_FIELDS = (
    Field("timestamp_ms", "timestamp"),
    Field("api_type_id", "ApiTypeId"),
    Field("hand_id", "HandId"),
    Field("phase", "Progress.Phase"),
    Field("action_type", "ActionType"),
    Field("next_action_seat", "Progress.NextActionSeat"),
    Field("pot", "Progress.Pot"),
    Field("chip", "Chip"),
    Field("bet_chip", "BetChip"),
    Field("seat_index", "SeatIndex"),
    Field("button_seat", "Game.ButtonSeat"),
    Field("sb_seat", "Game.SmallBlindSeat"),
    Field("bb_seat", "Game.BigBlindSeat"),
    Field("sb", "Game.SmallBlind"),
    Field("bb", "Game.BigBlind"),
    Field("ante", "Game.Ante"),
    Field("current_blind_lv", "Game.CurrentBlindLv"),
    Field("next_blind_unix_seconds", "Game.NextBlindUnixSeconds"),
    Field("seat_user_ids", "SeatUserIds", BIGINT_ARRAY_TYPE),
    Field("hole_cards", "Player.HoleCards", BIGINT_ARRAY_TYPE),
    Field("community_cards", "CommunityCards", BIGINT_ARRAY_TYPE),
    Field("results", "Results", RESULTS_TYPE),
)
PAYLOAD_COLUMNS = tuple(field.column for field in PAYLOAD_FIELDS)
PAYLOAD_SCHEMA = ", ".join(f"{field.column} {field.type}" for field in PAYLOAD_FIELDS)

# Deduplication key: rows that match on all of these columns are the same event.
EVENT_IDENTITY = ("capture_id", *PAYLOAD_COLUMNS)
