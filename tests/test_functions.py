"""Test edge cases of the row-level functions."""

from datetime import date, datetime

import pytest

from handmill.functions.arithmetic import capped_ratio, floor_div, ratio, rounded_ratio
from handmill.functions.cards import StartingHand, card_text, cards_text
from handmill.functions.columns import literal, named_exprs
from handmill.functions.seats import player_at, position_name, seat_of, seated_players
from handmill.functions.times import (
    epoch_ms,
    from_epoch_ms,
    month_start,
    second_boundaries_between,
)
from tests.builders import cards, frame

NULL_ARRAY_SQL = "cast(NULL AS array<bigint>)"


@pytest.mark.parametrize(
    ("sql", "expected"),
    [
        (card_text("48"), "As"),
        (card_text("34"), "Td"),
        (card_text("-1"), None),
        (cards_text("array(48, -1, NULL, 52, 3, 8589934592)"), ["As", "2c"]),
        (cards_text(NULL_ARRAY_SQL), None),
        (seated_players("array(7L, -1, NULL, 7, 5)"), [7, 5]),
        (seated_players(NULL_ARRAY_SQL), []),
        (seat_of("array(7, 5, 5)", "5"), 1),
        (player_at("array(7, -1)", "1"), -1),
        (player_at("array(7, -1)", "-1"), None),
        (player_at("array(7, -1)", "8589934592"), None),
        (position_name("2", "2", "2", "4"), "BTN"),
        (position_name("1", "4", "5", "0"), "UTG"),
        (position_name("1", "0", "2", "3"), None),
        (ratio("3", "0"), 0.0),
        (capped_ratio("3", "0"), 0.0),
        (capped_ratio("3", "2"), 1.0),
        (rounded_ratio("1", "160"), 0.0063),
        (rounded_ratio("-1", "160"), -0.0063),
        (floor_div("-1", 1000), -1),
        (floor_div("9007199254740993", 1), 9007199254740993),
        (second_boundaries_between("900", "1100"), 1),
        (second_boundaries_between("1000", "1999"), 0),
        # This local time falls in a DST gap in the test session's time zone.
        (from_epoch_ms("1710037800123"), datetime(2024, 3, 10, 2, 30, 0, 123000)),
        (epoch_ms("TIMESTAMP_NTZ '2024-03-10 02:30:00.123999'"), 1710037800123),
        (epoch_ms("TIMESTAMP_NTZ '1969-12-31 23:59:59.9995'"), -1),
        (from_epoch_ms("9223372036854775807"), None),
        (month_start("TIMESTAMP_NTZ '2024-03-01 00:00:00'"), date(2024, 3, 1)),
        (literal("it's a \\ test"), "it's a \\ test"),
    ],
    ids=lambda value: str(value)[:24].strip(),
)
def test_expression(spark, sql, expected):
    assert spark.sql(f"SELECT {sql}").first()[0] == expected


def test_starting_hands_map_to_169_classes_regardless_of_card_order(spark):
    hands = [[a, b] for a in range(52) for b in range(52) if a != b] + [
        [48],
        [48, -1],
        [],
    ]
    hand = StartingHand("cards")
    classified_df = frame(
        spark, "cards array<bigint>", [(pair,) for pair in hands]
    ).select(
        "cards",
        *named_exprs(
            notation=hand.notation, kind=hand.hand_type, category=hand.category
        ),
    )
    classes = {tuple(row[0]): row[1:] for row in classified_df.collect()}

    assert len({classes[key] for key in classes if classes[key][0]}) == 169
    assert all(classes[a, b] == classes[b, a] for a in range(52) for b in range(a))
    assert classes[tuple(cards("Js Jd"))] == ("JJ", "POCKET_PAIR", "PREMIUM_PAIR")
    assert classes[tuple(cards("8h 9h"))] == ("98s", "SUITED_CONNECTOR", "MEDIUM_CARDS")
    assert classes[tuple(cards("2c Ad"))] == ("A2o", "OFFSUIT", "SMALL_CARDS")
    assert classes[(48,)] == classes[48, -1] == classes[()] == (None, None, None)
