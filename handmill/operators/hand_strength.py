"""Evaluate seven-card poker hands with bitwise operations, entirely within Spark codegen.

A set of cards is a 64-bit mask with 16 bits per suit, and a set of ranks is a 13-bit mask whose
most significant bit is the ace. Numerically comparing two rank masks with the same bit count
compares their highest ranks first, which is how poker breaks ties.
"""

from collections.abc import Iterable
from enum import IntEnum

from pyspark.sql import DataFrame

from handmill.functions.cards import (
    RANKS,
    SUITS,
    is_card,
    rank_letter,
    rank_of,
    suit_of,
)
from handmill.functions.columns import decode, is_in, named_exprs


class RankType(IntEnum):
    """Poker hand categories, strongest first, numbered as in result events."""

    ROYAL_FLUSH = 0
    STRAIGHT_FLUSH = 1
    FOUR_OF_A_KIND = 2
    FULL_HOUSE = 3
    FLUSH = 4
    STRAIGHT = 5
    THREE_OF_A_KIND = 6
    TWO_PAIR = 7
    ONE_PAIR = 8
    HIGH_CARD = 9


_RANK_BITS = len(RANKS)
_ALL_RANKS = (1 << _RANK_BITS) - 1
_ACE = 1 << (_RANK_BITS - 1)
_BITS_PER_SUIT = 16

# Per rank type: (number of main ranks, cards per main rank, number of kicker ranks).
# A straight is represented by its highest rank alone.
_HAND_COMPOSITION = {
    RankType.ROYAL_FLUSH: (1, 1, 0),
    RankType.STRAIGHT_FLUSH: (1, 1, 0),
    RankType.FOUR_OF_A_KIND: (1, 4, 1),
    RankType.FULL_HOUSE: (1, 3, 1),
    RankType.FLUSH: (5, 1, 0),
    RankType.STRAIGHT: (1, 1, 0),
    RankType.THREE_OF_A_KIND: (1, 3, 2),
    RankType.TWO_PAIR: (2, 2, 1),
    RankType.ONE_PAIR: (1, 2, 3),
    RankType.HIGH_CARD: (5, 1, 0),
}
_MAIN_RANKS, _CARDS_PER_RANK, _KICKER_RANKS = (
    dict(zip(map(int, _HAND_COMPOSITION), column))
    for column in zip(*_HAND_COMPOSITION.values())
)


def card_bit(card: str) -> str:
    """Return SQL for the bitmask of one card, or 0 if the card is null or invalid."""
    bit_index = f"int({suit_of(card)} * {_BITS_PER_SUIT} + {rank_of(card)})"
    return f"if({is_card(card)}, shiftleft(1L, {bit_index}), 0L)"


def card_set(cards: str, size: int) -> str:
    """Return SQL for the bitmask of the cards in the first `size` elements of an array."""
    return f"({' | '.join(card_bit(f'get({cards}, {i})') for i in range(size))})"


def with_strength(df: DataFrame, card_mask: str, output_col: str) -> DataFrame:
    """Add a score for the best five of seven cards. Higher is stronger, and ties score equally.

    Each stage is a separate projection, so no intermediate value is computed twice.
    Aggregate or materialize the strength before filtering on it. Otherwise Spark pushes the
    predicate down through every stage, and the expression grows exponentially.
    """
    # Without null checks, the generated code is small enough to compile even for two hands per row.
    card_exprs = {"_cards": f"coalesce({card_mask}, 0)"}
    suits = {
        f"_{suit}": f"int(shiftright(_cards, {_BITS_PER_SUIT * i}) & {_ALL_RANKS})"
        for i, suit in enumerate(SUITS)
    }
    rank_masks = {
        "_once": "_s | _h | _d | _c",
        "_twice": "(_s & _h) | (_d & _c) | ((_s | _h) & (_d | _c))",
        "_thrice": "(_s & _h & (_d | _c)) | (_d & _c & (_s | _h))",
        "_four_times": "_s & _h & _d & _c",
        "_flush": " | ".join(
            f"if(bit_count({suit}) >= 5, {suit}, 0)" for suit in suits
        ),
    }
    runs = {
        "_run": _straight_high_ranks("_once"),
        "_suited_run": _straight_high_ranks("_flush"),
    }
    # Per rank type, strongest first: (match condition, mask of candidate main ranks).
    rules = {
        RankType.ROYAL_FLUSH: (f"_suited_run >= {_ACE}", "_suited_run"),
        RankType.STRAIGHT_FLUSH: ("_suited_run > 0", "_suited_run"),
        RankType.FOUR_OF_A_KIND: ("_four_times > 0", "_four_times"),
        RankType.FULL_HOUSE: ("_thrice > 0 AND bit_count(_twice) > 1", "_thrice"),
        RankType.FLUSH: ("_flush > 0", "_flush"),
        RankType.STRAIGHT: ("_run > 0", "_run"),
        RankType.THREE_OF_A_KIND: ("_thrice > 0", "_thrice"),
        RankType.TWO_PAIR: ("bit_count(_twice) > 1", "_twice"),
        RankType.ONE_PAIR: ("_twice > 0", "_twice"),
        RankType.HIGH_CARD: ("true", "_once"),
    }
    best_hand = {
        "_kind": _case_when(
            (condition, rank_type) for rank_type, (condition, _) in rules.items()
        ),
        "_makers": _case_when(rules.values()),
    }
    main_ranks = {
        "_main": _highest_ranks("_makers", decode("_kind", _MAIN_RANKS, default="0"))
    }
    kickers = {
        "_others": f"if(_kind = {RankType.FULL_HOUSE}, _twice, _once) & ~_main",
        "_kickers": decode("_kind", _KICKER_RANKS, default="0"),
    }
    strength = f"""
        shiftleft({RankType.HIGH_CARD} - _kind, {2 * _RANK_BITS}) | shiftleft(_main, {_RANK_BITS})
        | if(_kickers = 0, 0, {_highest_ranks("_others", "_kickers")})"""

    staged_df = df
    for stage in (card_exprs, suits, rank_masks, runs, best_hand, main_ranks, kickers):
        staged_df = staged_df.select("*", *named_exprs(**stage))
    return staged_df.selectExpr(*df.columns, f"{strength} AS {output_col}")


def rank_type_of(strength: str) -> str:
    """Return SQL that extracts the `RankType` from a hand strength."""
    return f"({RankType.HIGH_CARD} - shiftright({strength}, {2 * _RANK_BITS}))"


def ranks_text(strength: str) -> str:
    """Return SQL for a hand's five ranks, by descending frequency then rank: 'KK44A', '5432A'."""
    rank_type = rank_type_of(strength)

    def format_ranks(bit_offset: int, repeats: str) -> str:
        letter = f"repeat({rank_letter('r')}, getbit({strength}, r + {bit_offset}) * {repeats})"
        return (
            f"array_join(transform(sequence({_RANK_BITS - 1}, 0), r -> {letter}), '')"
        )

    main = format_ranks(_RANK_BITS, decode(rank_type, _CARDS_PER_RANK))
    kickers = format_ranks(0, f"if({rank_type} = {RankType.FULL_HOUSE}, 2, 1)")
    rank_order = f"'{RANKS[::-1]}{RANKS[-1]}'"
    straights = (RankType.ROYAL_FLUSH, RankType.STRAIGHT_FLUSH, RankType.STRAIGHT)
    return f"""if({is_in(rank_type, map(int, straights))},
        substr({rank_order}, instr({rank_order}, {main}), 5), concat({main}, {kickers}))"""


def _case_when(cases: Iterable[tuple[str, object]]) -> str:
    return f"CASE {' '.join(f'WHEN {cond} THEN {value}' for cond, value in cases)} ELSE 0 END"


def _straight_high_ranks(rank_mask: str) -> str:
    """Return SQL for the mask of ranks that top a straight. The ace can be high or low."""
    four_consecutive = " & ".join(
        f"shiftleft({rank_mask}, {shift})" for shift in range(4)
    )
    low_ace = f"shiftleft(shiftright({rank_mask}, {_RANK_BITS - 1}), 3)"
    return f"{four_consecutive} & (shiftleft({rank_mask}, 4) | {low_ace})"


def _highest_ranks(rank_mask: str, count: str) -> str:
    """Return SQL for the top `count` ranks of a mask. With seven cards, at most two are dropped."""

    def clear_lowest_bit(mask: str) -> str:
        return f"({mask} & ({mask} - 1))"

    return f"""
        CASE bit_count({rank_mask}) - {count}
            WHEN 1 THEN {clear_lowest_bit(rank_mask)}
            WHEN 2 THEN {clear_lowest_bit(clear_lowest_bit(rank_mask))}
            ELSE {rank_mask}
        END"""
