"""Test bitwise hand evaluation against a pure Python search of all five-card combinations."""

import random
from collections import Counter
from itertools import combinations

import pytest

from handmill.analytics.jobs import showdown_evaluation
from handmill.analytics.money import build_ledger
from handmill.analytics.showdowns import (
    compute_equity,
    evaluate_showdowns,
    compute_all_in_luck,
)
from handmill.functions.cards import RANKS
from tests.builders import (
    parse_betting_script,
    cards,
    frame,
    make_hand,
    make_showdown_result,
)
from tests.comparing import collect_sorted_rows

HAND_TYPE_BY_RANK_COUNTS = {
    (4, 1): 2,
    (3, 2): 3,
    (3, 1, 1): 6,
    (2, 2, 1): 7,
    (2, 1, 1, 1): 8,
}


def five_card_value(five) -> tuple[int, list[int]]:
    """Return a hand's sort key: the negated rank type, then the card ranks in tie-break order."""
    counts = Counter(card // 4 for card in five)
    ranks = sorted(
        counts.elements(), key=lambda rank: (counts[rank], rank), reverse=True
    )
    if len(counts) < 5:
        return (
            -HAND_TYPE_BY_RANK_COUNTS[tuple(sorted(counts.values(), reverse=True))],
            ranks,
        )
    if ranks == [12, 3, 2, 1, 0]:
        ranks = [3, 2, 1, 0, -1]
    is_flush = len({card % 4 for card in five}) == 1
    is_straight = ranks[0] - ranks[4] == 4
    if is_flush and is_straight:
        return (0 if ranks[0] == 12 else -1), ranks
    return -(4 if is_flush else 5 if is_straight else 9), ranks


def evaluate_best_hand(seven_cards):
    return max(map(five_card_value, combinations(seven_cards, 5)))


def test_best_hands_and_rankings_match_brute_force(spark):
    rng = random.Random(3)
    # Reduced decks make rare hand types more frequent.
    ace_to_five = [*range(16), *range(48, 52)]
    decks = [range(52), range(0, 52, 2), range(32, 52), ace_to_five, range(0, 52, 4)]
    hands, results, expected = [], [], []
    for hand_id in range(2500):
        dealt_cards = rng.sample(decks[hand_id % len(decks)], 11)
        matchup = [dealt_cards[5:7], dealt_cards[7:9], dealt_cards[9:]]
        values = [
            evaluate_best_hand(dealt_cards[:5] + hole_cards) for hole_cards in matchup
        ]
        hands.append(make_hand(hand_id, community_cards=dealt_cards[:5]))
        for player, (hole_cards, value) in enumerate(zip(matchup, values)):
            results.append(
                make_showdown_result(
                    hand_id, player, hole_cards=hole_cards, rank_type=8
                )
            )
            text = "".join(RANKS[r] for r in value[1])
            place = 1 + sum(v > value for v in values)
            expected.append((hand_id, player, -value[0], text, place, value[0] != -8))

    actual_df = evaluate_showdowns(
        frame(spark, "hands", hands), frame(spark, "hand_results", results)
    )
    assert collect_sorted_rows(actual_df) == expected
    assert {row[2] for row in expected} == set(range(10))
    assert {row[2] for row in expected if row[3] == "5432A"} == {1, 5}


def test_evaluation_requires_seven_distinct_valid_cards(spark):
    board = cards("As Kd 9c 5h 2s")
    hands = [make_hand(1, community_cards=board)] * 2 + [
        make_hand(2, community_cards=[*board[:4], None])
    ]
    cases = [
        [8, 9],
        [8, 8],
        [8, 48],
        [8, -1],
        [8, 52],
        [8, None],
        [8],
        [8, 9, 10],
        None,
    ]
    results = [
        make_showdown_result(h, p, hole_cards=hole_cards)
        for h in (1, 2)
        for p, hole_cards in enumerate(cases)
    ] * 2
    actual_df = evaluate_showdowns(
        frame(spark, "hands", hands), frame(spark, "hand_results", results)
    )
    assert collect_sorted_rows(actual_df) == [(1, 0, 8, "44AK9", 1, False)]


def test_reported_rank_mismatch_rate_is_below_two_percent(spark, small_dir):
    evaluated = showdown_evaluation(spark, small_dir).collect()
    assert sum(row.mismatch for row in evaluated) < 0.02 * len(evaluated)


def test_equity_matches_brute_force_over_all_run_outs(spark):
    rng = random.Random(4)
    deals = [rng.sample(range(52), 7 + (n > 3)) for n in range(30)]
    deals.append(cards("As Kd Ah Kc 2s 7s 9d"))
    hands, results, expected = [], [], []
    for hand_id, dealt_cards in enumerate(deals):
        matchup, board = [dealt_cards[:2], dealt_cards[2:4]], dealt_cards[4:]
        hands.append(make_hand(hand_id, community_cards=board))
        run_outs = list(combinations(set(range(52)) - set(dealt_cards), 5 - len(board)))
        values = [
            [
                evaluate_best_hand([*hole_cards, *board, *run_out])
                for run_out in run_outs
            ]
            for hole_cards in matchup
        ]
        for player, hole_cards in enumerate(matchup):
            results.append(
                make_showdown_result(
                    hand_id, player, hole_cards=hole_cards, hand_ranking=1 + player
                )
            )
            wins = sum(
                value > opponent_value
                for value, opponent_value in zip(values[player], values[1 - player])
            )
            ties = sum(
                value == opponent_value for value, opponent_value in zip(*values)
            )
            equity = (wins + ties / 2) / len(run_outs)
            expected.append((hand_id, player, len(run_outs), wins, ties, equity))

    folded_result = make_showdown_result(0, 9, hand_ranking=-1)
    three_way = ["2c 2d", "3c 3d", "4c 4d"]
    hands += [
        make_hand(hand_id, community_cards=cards("As Ks Qs")) for hand_id in (98, 99)
    ]
    results += [
        make_showdown_result(98, p, text, hand_ranking=1)
        for p, text in enumerate(["As 2d", "3c 3d"])
    ]
    results += [
        make_showdown_result(99, p, text, hand_ranking=1)
        for p, text in enumerate(three_way)
    ] + [folded_result]
    actual_df = compute_equity(
        frame(spark, "hands", hands * 2), frame(spark, "hand_results", results * 2)
    )
    assert sorted(map(tuple, actual_df.collect())) == expected


def test_luck_is_contested_pot_times_difference_between_outcome_and_equity(spark):
    board = cards("2c 7d 9h Jc")
    hands_df = frame(
        spark, "hands", [make_hand(n, [1, 2, 3], community_cards=board) for n in (1, 2)]
    )
    # Player 1 leaves 2,000 of dead money, and player 3 bets 7,800 more than can be called.
    all_in_actions = parse_betting_script(
        1, "1 RAISE 2000, 2 ALL_IN 2150, 3 ALL_IN 9900, 1 FOLD"
    )
    actions_df = frame(
        spark,
        "player_actions",
        all_in_actions + parse_betting_script(2, "1 FOLD, 2 CALL 50, 3 CHECK"),
    )
    results = [
        make_showdown_result(1, 2, "Ks Kd", hand_ranking=1, reward_chip=6400),
        make_showdown_result(1, 3, "As Ad", hand_ranking=2, reward_chip=7800),
        make_showdown_result(2, 2, "Ks Kd", hand_ranking=1, reward_chip=200),
        make_showdown_result(2, 3, "As Ad", hand_ranking=2, reward_chip=0),
    ]
    results_df = frame(spark, "hand_results", results * 2)

    ledger = build_ledger(hands_df, actions_df, results_df)
    kings, aces = collect_sorted_rows(
        compute_all_in_luck(compute_equity(hands_df, results_df), ledger, actions_df)
    )
    luck = 64_000 * 42 / 44
    assert kings == pytest.approx((2, 1, 2 / 44, 42_000 - luck, 42_000, luck))
    assert aces == pytest.approx((3, 1, 42 / 44, luck - 22_000, -22_000, -luck))
