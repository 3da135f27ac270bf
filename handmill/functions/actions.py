"""Predicates and labels for the staged actions table."""

from handmill.codes import STREET_NAMES
from handmill.functions.columns import decode, is_in

CHECK = "(action_name = 'CHECK')"
CALL = "(action_name = 'CALL')"
FOLD = "(action_name = 'FOLD')"
BET_OR_RAISE = is_in("action_name", ["BET", "RAISE"])
AGGRESSIVE = is_in("action_name", ["BET", "RAISE", "ALL_IN"])
VOLUNTARY = is_in("action_name", ["CALL", "BET", "RAISE", "ALL_IN"])

PREFLOP = "(phase = 0)"
FLOP = "(phase = 1)"
POSTFLOP = "(phase BETWEEN 1 AND 3)"
VALID_STREET = "(phase BETWEEN 0 AND 3)"

# Sort keys that put a hand's actions in chronological order.
PLAY_ORDER = ("phase", "action_order")

_ACTION_LETTERS = {
    "CHECK": "X",
    "BET": "B",
    "FOLD": "F",
    "CALL": "C",
    "RAISE": "R",
    "ALL_IN": "A",
}


def street_name(phase: str) -> str:
    """Map phases 0 to 3 to street names, and other values to null."""
    return decode(phase, dict(enumerate(STREET_NAMES)))


def action_letter(action_name: str) -> str:
    """Map an action to its letter in a betting line, or '?' if the action is unknown."""
    return decode(action_name, _ACTION_LETTERS, default="'?'")
