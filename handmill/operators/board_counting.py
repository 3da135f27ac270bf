"""Count the five-card boards won by each starting hand, without enumerating every board.

Unless a player makes a flush, a board's outcome depends only on its ranks, and there are just
6,175 rank combinations. All boards are first counted by rank. Those with three or more cards of
one suit (at most one suit can qualify) are then corrected where a flush changes the result.

Only the best hand matters, so players are compared once per rank combination and once per set of
suited cards. Each of the many combinations of the two then needs only one comparison.
"""

from itertools import combinations, combinations_with_replacement
from math import comb, lcm

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from handmill.codes import SEATS
from handmill.functions.cards import RANKS, SUITS
from handmill.operators.hand_strength import card_set, with_strength

# A pot of this many shares divides evenly among any number of winners.
SHARES_PER_POT = lcm(*range(1, SEATS + 1))

_RANKS, _SUITS = range(len(RANKS)), len(SUITS)
_BINOMIALS = np.array([[comb(n, k) for k in range(6)] for n in range(_SUITS + 1)])

# A set of winners is encoded as a bitmask with one bit per player.
_PLAYER_BITS = (1 << np.arange(SEATS, dtype=np.uint8))[:, None]
_WINNER_SETS = 1 << SEATS


def _key(ranks: tuple[int, ...]) -> int:
    """Encode a rank multiset as a three-bit count per rank, so adding keys combines multisets."""
    return sum(8**rank for rank in ranks)


def _rank_set_keys(rank_sets: list[tuple[int, ...]]) -> np.ndarray:
    return np.array(list(map(_key, rank_sets)))


class _Draws:
    """Precomputed binomial coefficients for counting the ways to draw each rank multiset."""

    def __init__(self, rank_sets: list[tuple[int, ...]]):
        counts = [[ranks.count(rank) for ranks in rank_sets] for rank in _RANKS]
        self._per_rank = np.ascontiguousarray(_BINOMIALS[:, counts], np.int16)

    def ways(self, remaining: np.ndarray) -> np.ndarray:
        """Count the ways to draw each multiset, given the number of remaining cards per rank."""
        return self._per_rank[remaining, np.arange(len(remaining))].prod(
            axis=0, dtype=np.int16
        )


class BoardCounter:
    """Counts board outcomes using static lookup tables (a few MB) built with `with_strength`."""

    def __init__(self, spark: SparkSession):
        seven_card_ranks = sorted(combinations_with_replacement(_RANKS, 7), key=_key)
        flushes = [ranks for size in (5, 6, 7) for ranks in combinations(_RANKS, size)]
        # Assign suits round-robin so that equal ranks get different suits and no flush is formed.
        hands = [
            [_SUITS * rank + i % _SUITS for i, rank in enumerate(ranks)]
            for ranks in seven_card_ranks
        ]
        hands += [[_SUITS * rank for rank in ranks] for ranks in flushes]
        hands_df = spark.createDataFrame(
            pa.table({"place": range(len(hands)), "cards": hands})
        )
        scored_hands = (
            with_strength(hands_df, card_set("cards", 7), "strength")
            .drop("cards")
            .toArrow()
        )
        # Only relative order matters, so use a dense rank: it fits 16 bits and leaves 0 for "no flush".
        _, dense_ranks = np.unique(
            scored_hands.sort_by("place")["strength"].to_numpy(), return_inverse=True
        )
        strengths = (dense_ranks + 1).astype(np.int16)

        self._flush_strengths = np.zeros(1 << len(_RANKS), strengths.dtype)
        self._flush_strengths[list(map(_bits, flushes))] = strengths[
            len(seven_card_ranks) :
        ]

        boards = sorted(combinations_with_replacement(_RANKS, 5), key=_key)
        board_keys = _rank_set_keys(boards)
        card_keys = _rank_set_keys([(rank,) for rank in _RANKS])
        hand_keys = card_keys[:, None, None] + card_keys[:, None] + board_keys
        self._rank_strengths = strengths[
            np.searchsorted(_rank_set_keys(seven_card_ranks), hand_keys)
        ]
        self._boards = _Draws(boards)

        # For 0, 1 and 2 off-suit cards: (suited rank bitmasks, off-suit draws, board indices).
        self._suited_boards = []
        for num_off_suit in range(3):
            suited_ranks = list(combinations(_RANKS, 5 - num_off_suit))
            off_suit_ranks = list(combinations_with_replacement(_RANKS, num_off_suit))
            board_indices = np.searchsorted(
                board_keys,
                _rank_set_keys(suited_ranks)[:, None] + _rank_set_keys(off_suit_ranks),
            )
            suited_masks = np.array(list(map(_bits, suited_ranks)))
            self._suited_boards.append(
                (suited_masks, _Draws(off_suit_ranks), board_indices)
            )

    def count(self, hole_cards: list[list[int]]) -> np.ndarray:
        """Return the outright wins, ties and pot shares over all boards for each pair of hole cards."""
        ranks, suits = np.divmod(hole_cards, _SUITS)
        in_deck = np.ones((_SUITS, len(_RANKS)), np.int64)
        in_deck[suits, ranks] = 0
        remaining = in_deck.sum(axis=0)
        best_non_flush, non_flush_winners = _find_winners(
            self._rank_strengths[ranks[:, 0], ranks[:, 1]]
        )
        win_counts = np.bincount(
            non_flush_winners, self._boards.ways(remaining), _WINNER_SETS
        )

        for suit in range(_SUITS):
            in_suit = suits == suit
            hole_masks = (in_suit << ranks).sum(axis=1)
            dealt_mask = hole_masks.sum()
            remaining_off_suit = remaining - in_deck[suit]
            # A flush requires one hole card of the suit for each off-suit board card.
            for suited_masks, off_suit_draws, board_indices in self._suited_boards[
                : in_suit.sum(axis=1).max() + 1
            ]:
                is_available = suited_masks & dealt_mask == 0
                best_flush, flush_winners = _find_winners(
                    self._flush_strengths.take(
                        hole_masks[:, None] | suited_masks[is_available]
                    )
                )
                boards = board_indices.compress(is_available, axis=0)
                flush_wins = (
                    best_flush[:, None] > best_non_flush.take(boards)
                ) * off_suit_draws.ways(remaining_off_suit)
                win_counts += np.bincount(
                    flush_winners, flush_wins.sum(axis=1), _WINNER_SETS
                )
                win_counts -= np.bincount(
                    non_flush_winners.take(boards).ravel(),
                    flush_wins.ravel(),
                    _WINNER_SETS,
                )
        return _count_outcomes(win_counts.astype(np.int64))[: len(hole_cards)]


def _bits(ranks: tuple[int, ...]) -> int:
    return sum(1 << rank for rank in ranks)


def _find_winners(strengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each column's maximum strength and winner bitmask, given one row per player."""
    max_strengths = strengths.max(axis=0)
    return max_strengths, np.bitwise_or.reduce(
        (strengths == max_strengths) * _PLAYER_BITS[: len(strengths)]
    )


def _count_outcomes(win_counts: np.ndarray) -> np.ndarray:
    """Convert board counts per winner bitmask into each player's wins, ties and pot shares."""
    is_winner = _PLAYER_BITS & np.arange(1, _WINNER_SETS) > 0
    board_counts = win_counts[1:]
    num_winners = is_winner.sum(axis=0)
    outcomes = [
        board_counts * (num_winners == 1),
        board_counts * (num_winners > 1),
        board_counts * (SHARES_PER_POT // num_winners),
    ]
    return is_winner @ np.column_stack(outcomes)
