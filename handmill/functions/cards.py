"""Format cards and classify starting hands.

A card is encoded as an integer from 0 to 51, with rank `card div 4` and suit `card % 4`.
"""

from handmill.functions.columns import only_if

# Rank and suit letters, indexed by code.
RANKS = "23456789TJQKA"
SUITS = "shdc"
DECK_SIZE = len(RANKS) * len(SUITS)

PREMIUM_RANK = RANKS.index("J")
MEDIUM_RANK = RANKS.index("8")

# Classification labels returned by `StartingHand`.
HAND_TYPES = ("POCKET_PAIR", "SUITED_CONNECTOR", "SUITED", "CONNECTOR", "OFFSUIT")
HAND_CATEGORIES = (
    "PREMIUM_PAIR",
    "MEDIUM_PAIR",
    "SMALL_PAIR",
    "PREMIUM_CARDS",
    "MEDIUM_CARDS",
    "SMALL_CARDS",
)


def is_card(card: str) -> str:
    """Check whether the value is a valid card code. Hidden cards are not valid."""
    return f"({card} >= 0 AND {card} < {DECK_SIZE})"


def rank_of(card: str) -> str:
    """Return a card's rank, from 0 (two) to 12 (ace)."""
    return f"({card} div {len(SUITS)})"


def suit_of(card: str) -> str:
    """Return a card's suit, from 0 to 3."""
    return f"({card} % {len(SUITS)})"


def rank_letter(rank: str) -> str:
    """Format a rank as a single character, '2' to 'A'."""
    return f"substr('{RANKS}', int({rank}) + 1, 1)"


def card_text(card: str) -> str:
    """Format a card as rank and suit, such as 'As' for 48. Invalid codes return null."""
    suit_letter = f"substr('{SUITS}', int({suit_of(card)}) + 1, 1)"
    return only_if(
        is_card(card), f"concat({rank_letter(rank_of(card))}, {suit_letter})"
    )


def cards_text(cards: str) -> str:
    """Format an array of cards in order, dropping invalid codes. A null array returns null."""
    return f"array_compact(transform({cards}, card -> {card_text('card')}))"


class StartingHand:
    """Expressions that classify the first two cards of an array; null unless both are valid."""

    def __init__(self, hole_cards: str):
        first = f"get({hole_cards}, 0)"
        second = f"get({hole_cards}, 1)"
        self.is_known = f"({is_card(first)} AND {is_card(second)})"
        self._high = f"greatest({rank_of(first)}, {rank_of(second)})"
        self._low = f"least({rank_of(first)}, {rank_of(second)})"
        self._paired = f"{rank_of(first)} = {rank_of(second)}"
        self._suited = f"{suit_of(first)} = {suit_of(second)}"

    @property
    def notation(self) -> str:
        """Standard notation for one of the 169 starting hands, such as 'TT', 'AKs' or '72o'."""
        suffix = f"CASE WHEN {self._paired} THEN '' WHEN {self._suited} THEN 's' ELSE 'o' END"
        letters = f"{rank_letter(self._high)}, {rank_letter(self._low)}"
        return only_if(self.is_known, f"concat({letters}, {suffix})")

    @property
    def hand_type(self) -> str:
        """One of `HAND_TYPES`. Ace-two is not treated as a connector."""
        hand_type_expr = f"""
            CASE {self._high} - {self._low}
                WHEN 0 THEN 'POCKET_PAIR'
                WHEN 1 THEN if({self._suited}, 'SUITED_CONNECTOR', 'CONNECTOR')
                ELSE if({self._suited}, 'SUITED', 'OFFSUIT')
            END"""
        return only_if(self.is_known, hand_type_expr)

    @property
    def category(self) -> str:
        """One of `HAND_CATEGORIES`. The lower rank determines the tier."""
        tier = f"""
            CASE WHEN {self._low} >= {PREMIUM_RANK} THEN 'PREMIUM'
                 WHEN {self._low} >= {MEDIUM_RANK} THEN 'MEDIUM'
                 ELSE 'SMALL'
            END"""
        return only_if(
            self.is_known, f"concat({tier}, if({self._paired}, '_PAIR', '_CARDS'))"
        )

    @property
    def is_strong(self) -> str:
        """Whether the cards are a pair or both jack or higher."""
        return only_if(
            self.is_known, f"{self._paired} OR {self._low} >= {PREMIUM_RANK}"
        )
