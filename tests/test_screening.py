"""Test bot and collusion detection among legitimate players. All cheating data is synthetic."""

import random
from datetime import timedelta

from handmill.analytics.money import build_ledger
from handmill.learning.automation import detect_automated_accounts
from handmill.learning.collusion import detect_colluding_pairs
from handmill.sources.inputs import read_staged
from tests.builders import (
    NOON,
    parse_betting_script,
    frame,
    make_hand,
    make_showdown_result,
)
from tests.comparing import collect_sorted_rows


def test_flags_bots_but_not_humans_with_one_weak_signal(spark, medium_dir):
    rng = random.Random(10)
    # Per account: think time variability, bet sizes, and minutes between hands.
    accounts = {
        1: (0.03, [50], 30),
        2: (0.08, [30, 60, 90], 1),
        3: (0.8, [50], 1),
        4: (0.8, [30, 90], 30),
    }
    hands, actions = [], []
    for player, (sigma, bet_sizes, interval_minutes) in accounts.items():
        for hand_index in range(100):
            start = NOON + timedelta(minutes=hand_index * interval_minutes)
            hands.append(make_hand(len(hands), [player], start_timestamp=start))
            chips = rng.choice(bet_sizes)
            *prior_actions, bet = parse_betting_script(
                len(hands) - 1, f"9 CHECK / 9 CHECK, {player} BET {chips}"
            )
            think_time = timedelta(seconds=rng.lognormvariate(0.5, sigma))
            bet.update(
                event_timestamp=prior_actions[-1]["event_timestamp"] + think_time,
                pot=100 + chips,
            )
            actions += [*prior_actions, bet]
    baseline_hands_df, baseline_actions_df, _ = read_staged(spark, medium_dir)

    screened_df = detect_automated_accounts(
        baseline_hands_df.union(frame(spark, "hands", hands)),
        baseline_actions_df.union(frame(spark, "player_actions", actions)),
    )
    flagged_or_injected_df = screened_df.where("flagged OR player_id BETWEEN 1 AND 4")
    assert collect_sorted_rows(
        flagged_or_injected_df, "player_id", "flagged", "reasons"
    ) == [
        (1, True, "uniform_timing,fixed_bet_sizes,machine_hours"),
        (2, True, "uniform_timing"),
        (3, False, "fixed_bet_sizes"),
        (4, False, "machine_hours"),
    ]


def test_screens_active_hours_for_accounts_with_few_or_no_actions(spark):
    start_times = [NOON.replace(hour=hour) for hour in range(22)]
    hands = [
        make_hand(n, [1, 2 + n % 2], start_timestamp=start)
        for n, start in enumerate(start_times)
    ]
    actions_df = frame(
        spark, "player_actions", parse_betting_script(0, "2 CALL 100, 3 CHECK, 4 FOLD")
    )
    screened_df = detect_automated_accounts(frame(spark, "hands", hands), actions_df)
    assert collect_sorted_rows(
        screened_df, "player_id", "timed_actions", "timing_z", "reasons", "flagged"
    ) == [
        (1, 0, None, "machine_hours", False),
        (2, 0, None, "", False),
        (3, 1, None, "", False),
        (4, 1, None, "", False),
    ]


def test_flags_colluding_pairs_but_not_passive_or_losing_players(spark, medium_dir):
    rng = random.Random(11)
    hands, actions, results = [], [], []

    def add_hands(a, b, num_hands, aggression=0.5, a_win_rate=0.5):
        for _ in range(num_hands):
            hand_id = len(hands)
            flop_actions = (
                f"{p} {'BET' if rng.random() < aggression else 'CALL'} 100"
                for p in (a, b)
            )
            hands.append(make_hand(hand_id, [-1, a, b]))
            actions.extend(
                parse_betting_script(
                    hand_id, f"{a} CALL 50, {b} CHECK / {', '.join(flop_actions)}"
                )
            )
            results.append(
                make_showdown_result(
                    hand_id, a if rng.random() < a_win_rate else b, reward_chip=400
                )
            )

    for opponent in range(100, 140):
        for player in (1, 2, 3, 4, 8):
            add_hands(player, opponent, 5)
        for passive_player in (5, 6):
            add_hands(passive_player, opponent, 5, aggression=0.02)
        add_hands(7, opponent, 9, a_win_rate=0.2)
    add_hands(1, 2, 60, aggression=0.02)
    add_hands(3, 4, 60, a_win_rate=0.03)
    add_hands(5, 6, 60, aggression=0.02)
    add_hands(7, 8, 60, a_win_rate=0.2)
    injected_tables = zip(
        ("hands", "player_actions", "hand_results"), (hands, actions, results)
    )
    tables = [
        baseline_df.union(frame(spark, name, rows))
        for baseline_df, (name, rows) in zip(
            read_staged(spark, medium_dir), injected_tables
        )
    ]

    flagged_df = detect_colluding_pairs(build_ledger(*tables), tables[1]).where(
        "flagged"
    )
    assert collect_sorted_rows(flagged_df, "player_a", "player_b", "reasons") == [
        (1, 2, "soft_play"),
        (3, 4, "chip_passing"),
    ]
