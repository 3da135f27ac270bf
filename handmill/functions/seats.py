"""Expressions for seat lookups and table positions."""

from handmill.codes import EMPTY_SEAT, SEATS
from handmill.functions.columns import decode

# The positions at a six-seat table, clockwise from the button.
POSITIONS = ("BTN", "SB", "BB", "UTG", "HJ", "CO")

# Non-blind positions, keyed by seat offset from the button.
_POSITIONS_BY_OFFSET = {3: "UTG", 4: "HJ", 5: "CO"}


def seated_players(seat_list: str) -> str:
    """Return the distinct players in seat order, or an empty array if the seat list is null."""
    return f"coalesce(array_except({seat_list}, array({EMPTY_SEAT}L, NULL)), array())"


def player_at(seat_list: str, seat: str) -> str:
    """Return the entry at a zero-based seat index, or null if the index is out of bounds."""
    return f"get({seat_list}, try_cast({seat} AS int))"


def seat_of(seat_list: str, player: str) -> str:
    """Return the zero-based index of a player's first seat, or -1 if they are not seated."""
    return f"(array_position({seat_list}, {player}) - 1)"


def cutoff_seat(seat_list: str, button_seat: str = "button_seat") -> str:
    """Return the last occupied seat before the button, or null if there is none."""
    preceding_seats = f"transform(sequence(1, {SEATS - 1}), back -> pmod({button_seat} - back, {SEATS}))"
    return f"get(filter({preceding_seats}, seat -> {player_at(seat_list, 'seat')} <> {EMPTY_SEAT}), 0)"


def position_name(
    seat: str,
    button_seat: str = "button_seat",
    sb_seat: str = "sb_seat",
    bb_seat: str = "bb_seat",
) -> str:
    """Map a seat to one of `POSITIONS`, or null.

    The button takes precedence over the blinds, and seat offsets include empty seats.
    """
    non_blind_position = decode(
        f"({seat} + {SEATS} - {button_seat}) % {SEATS}", _POSITIONS_BY_OFFSET
    )
    return f"""
        CASE {seat}
            WHEN {button_seat} THEN 'BTN' WHEN {sb_seat} THEN 'SB' WHEN {bb_seat} THEN 'BB'
            ELSE {non_blind_position}
        END"""
