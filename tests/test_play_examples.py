"""Test the jobs on the staged tables, using a few hands and manually computed expected results."""

from datetime import date, datetime, timedelta

from pytest import approx

from handmill.codes import TOURNAMENT
from tests.builders import (
    NOON,
    parse_betting_script,
    cards,
    make_hand,
    make_showdown_result,
)


def played(*scripts: str, **fields) -> list[dict]:
    """Build action rows from one betting script per hand, with hand IDs starting at 1."""
    return [
        row
        for n, script in enumerate(scripts, 1)
        for row in parse_betting_script(n, script, **fields)
    ]


def with_column_values(rows: list[dict], **columns: list) -> list[dict]:
    """Return copies of the rows with each given column set from a list of per-row values."""
    row_values = zip(*columns.values())
    return [
        row | dict(zip(columns, values))
        for row, values in zip(rows, row_values, strict=True)
    ]


# The small blind, player 2, folds nine times and then wins 1,000 from the big blind, player 3.
TEN_HANDS = {
    "hands": [make_hand(n, [1, 2, 3]) for n in range(1, 11)] * 2,
    "player_actions": played(
        *["1 FOLD, 2 FOLD"] * 9, "1 FOLD, 2 RAISE 950, 3 CALL 900 / 2 CHECK, 3 CHECK"
    ),
    "hand_results": [
        make_showdown_result(n, player, reward_chip=reward)
        for n, rewards in enumerate([(0, 150)] * 9 + [(2000, 0)], 1)
        for player, reward in zip((2, 3), rewards)
    ],
}


def test_short_all_in_after_check_counts_as_call(run_job):
    responses = ["1 ALL_IN 200", "1 ALL_IN 1000", "1 ALL_IN 1500", "1 FOLD"]
    scripts = [f"9 CHECK / 1 CHECK, 2 BET 1000, {response}" for response in responses]
    actions = played(*scripts, "9 CHECK / 1 CHECK, 2 CHECK")
    assert run_job("check_raise_stats", player_actions=actions) == [
        (1, 1, 4, 1, 2, 1, 0.25)
    ]


def test_cutoff_is_last_occupied_seat_before_button(run_job):
    hands = [make_hand(1, [1, 2, 3, 4, -1, -1]), make_hand(2, [1, 2, 3, 4, 5, 6])]
    actions = played("4 RAISE 300, 1 FOLD, 2 FOLD, 3 CALL 200", "4 RAISE 300, 2 FOLD")
    assert run_job("blind_steal_stats", hands=hands, player_actions=actions) == [
        (1, 1, 0, 0, 0, 0, 0, 0),
        (2, 2, 0, 0, 1, 1, 0, 1),
        (3, 1, 0, 0, 1, 0, 0, 0),
        (4, 2, 1, 1, 0, 0, 1, 0),
    ]


def test_hand_replay_includes_blinds_and_classifies_all_ins(run_job):
    script = "1 RAISE 300, 2 FOLD, 2 FOLD, 3 CALL 200 / 3 ALL_IN 500, 1 ALL_IN 400"
    actions = with_column_values(played(script), pot=[450, 450, 450, 650, 1150, 1550])
    assert run_job(
        "hand_replay", hands=[make_hand(1, [1, 2, 3])] * 2, player_actions=actions
    ) == [
        (1, 0, 1, 1, 100, 100, 0.4, 3, "RAISE"),
        (1, 0, 2, 2, 300, 250, 250 / 700, 3, "FOLD"),
        (1, 0, 3, 2, 300, 250, 250 / 700, 2, "FOLD"),
        (1, 0, 4, 3, 300, 200, 200 / 650, 2, "CALL"),
        (1, 1, 1, 3, 0, 0, None, 2, "BET"),
        (1, 1, 2, 1, 500, 500, 500 / 1650, 2, "CALL"),
    ]


def test_preflop_equity_is_exact_for_two_and_six_players(run_job):
    six_way = ["As Ks", "Ah Kh", "Qs Qd", "7c 2d", "5s 4c", "Th 9h"]
    matchups = [["As Ah", "Kd Kc"], six_way, ["As Ah", "As Kc"], ["As Ah", "Kd Kc"]]
    results = [
        make_showdown_result(n, player, text, hand_ranking=1)
        for n, matchup in enumerate(matchups, 1)
        for player, text in enumerate(matchup)
    ]
    actions = played(*["1 ALL_IN 9"] * 3, "1 CALL 9 / 1 ALL_IN 9")
    actual = run_job(
        "preflop_all_in_equity", player_actions=actions, hand_results=results * 2
    )
    # The published counts for aces against kings of the two other suits.
    assert actual[:2] == [
        (1, 0, 2, 1_712_304, 1_388_072, 6_538, approx(0.812555, abs=1e-6)),
        (1, 1, 2, 1_712_304, 317_694, 6_538, approx(0.187445, abs=1e-6)),
    ]
    assert [row[:4] for row in actual[2:]] == [
        (2, player, 6, 658_008) for player in range(6)
    ]
    assert sum(row[-1] for row in actual[2:]) == approx(1)


def test_only_last_preflop_raiser_can_continuation_bet(run_job):
    actions = played(
        "1 RAISE 300, 2 CALL 300 / 2 CHECK, 1 BET 200, 2 FOLD",
        "1 RAISE 300, 2 RAISE 900, 1 CALL 600 / 2 CHECK, 1 BET 200, 2 CALL 200",
    )
    assert run_job("continuation_bet_stats", player_actions=actions) == [
        (1, 2, 1, 1, 0, 0, 1, 0),
        (2, 2, 1, 0, 1, 1, 0, 1),
    ]


def test_flag_definitions_differ_on_all_ins_and_raised_limps(run_job):
    actions = played("2 CALL 100, 1 RAISE 300", "1 ALL_IN 500")
    assert run_job("flag_definition_diff", player_actions=actions)[:4] == [
        (1, "cbet_flop", 0, 0, 0, 2),
        (1, "is_3bet", 0, 1, 0, 1),
        (1, "is_pfr", 1, 1, 0, 0),
        (1, "is_vpip", 1, 1, 0, 0),
    ]


def test_action_ratios_are_null_for_zero_divisor_and_names_are_case_sensitive(run_job):
    actions = parse_betting_script(
        1, "1 ALL_IN 250, 2 CALL 50", pot=500, player_chip=1000
    )
    actions += parse_betting_script(2, "1 fold", pot=0, player_chip=5, bb=0)
    assert run_job("action_metrics", player_actions=actions) == [
        (1, 0, 1, 1, 2, 2.5, 1, 0, 0, 0, 0.25),
        (1, 0, 2, 2, 2, 0.5, 0, 1, 0, 0, 0.25),
        (2, 0, 1, 1, None, None, 0, 0, 0, 0, 0),
    ]


def test_duplicate_hands_do_not_inflate_violation_counts_of_other_tables(run_job):
    assert run_job(
        "key_violations",
        hands=[make_hand(1, [1, 2])] * 2,
        player_actions=played("1 CHECK, 3 CHECK, 3 FOLD", "1 CHECK"),
        hand_results=[make_showdown_result(1, 2)] * 2,
    ) == [
        ("duplicate", "hand_results", 1, 2, 2),
        ("duplicate", "hands", 1, None, 2),
        ("no_hand", "player_actions", 2, None, 1),
        ("not_seated", "player_actions", 1, 3, 2),
    ]


def test_head_to_head_requires_ten_shared_hands_and_excludes_ties_from_wins(run_job):
    hands = [make_hand(n, [2, 1, 3 if n else -1]) for n in range(10)] * 2
    results = [
        make_showdown_result(n, player, hand_ranking=place)
        for n, places in enumerate([(1, 2), (1, 1), (-1, 1)])
        for player, place in zip((1, 2), places)
    ]
    actual = run_job("head_to_head", hands=hands, hand_results=results)
    assert actual == [(1, 2, 10, 1, NOON + timedelta(minutes=9), 2, 1, 0)]


def test_pot_reconciliation_checks_each_action_and_payout(run_job):
    actions = with_column_values(
        played(*["1 BET 100, 2 CALL 100"] * 3), pot=[100, 200, 100, 250, 100, 200]
    )
    results = [
        make_showdown_result(n, 1, reward_chip=payout)
        for n, payout in enumerate([200, 250, 150, 10], 1)
    ]
    assert run_job(
        "pot_reconciliation", player_actions=actions, hand_results=results * 2
    ) == [
        (1, 200, 200, 0, "ok"),
        (2, 250, 250, 1, "broken_steps"),
        (3, 200, 150, 0, "payout_differs"),
        (4, None, 10, 0, "incomplete"),
    ]


def test_winnings_include_blinds_and_weight_hands_equally(run_job):
    assert run_job("player_winnings", **TEN_HANDS) == [
        (1, TOURNAMENT, 10, 0, 0, 0, 0, 0, 0, 0),
        (2, TOURNAMENT, 10, 1450, 2000, 550, 5500, 2000 / 1450, 55, approx(105)),
        (3, TOURNAMENT, 10, 1900, 1350, -550, -5500, 1350 / 1900, -55, approx(105)),
    ]


def test_short_leaderboard_includes_losing_players(run_job):
    group_key = (date(2024, 3, 1), TOURNAMENT)
    assert run_job("monthly_leaderboard", **TEN_HANDS) == [
        (*group_key, 1, 2, 10, 5500, 3),
        (*group_key, 2, 1, 10, 0, 3),
        (*group_key, 3, 3, 10, -5500, 3),
    ]


def test_position_stats_count_only_hands_with_action_and_result(run_job):
    assert run_job("position_stats", **TEN_HANDS) == [
        (2, "SB", 10, 1, 1, 1, 0.1, 0.1, 0.1, 5500),
        (3, "BB", 1, 1, 0, 0, 1, 0, 1, -10_000),
    ]


def test_tilt_window_covers_only_ten_hands_after_big_loss(run_job):
    scripts = ["1 RAISE 2000", *["1 CALL 100"] * 3, *["1 FOLD"] * 8, "1 CALL 100"]
    assert run_job(
        "tilt_after_losses",
        hands=[make_hand(n, [1, 2, 3]) for n in range(1, 14)],
        player_actions=played(*scripts),
        hand_results=[
            make_showdown_result(n, 3, reward_chip=150) for n in range(1, 14)
        ],
    ) == [(1, 1, 10, 3, 0.3, 2 / 3)]


def test_effective_stack_is_capped_at_second_largest_stack(run_job):
    actions = played("1 BET 100, 2 CALL 100, 3 FOLD / 1 BET 50")
    actions = with_column_values(actions, player_chip=[900, 400, None, 850])
    assert run_job("effective_stacks", player_actions=actions) == [
        (1, 1, 1000, 850, 500, 5),
        (1, 2, 500, 400, 500, 5),
        (1, 3, None, None, None, None),
    ]


def test_bet_wins_pot_only_if_opponent_folds(run_job):
    actions = parse_betting_script(1, "9 CHECK / 1 BET 50, 2 FOLD", pot=150)
    actions += parse_betting_script(2, "9 CHECK / 1 BET 70, 2 CALL 70", pot=170)
    actions += parse_betting_script(3, "9 CHECK / 1 BET 900", pot=1000)
    assert run_job("bet_sizing_profile", player_actions=actions) == [
        (1, 1, 2, 2, approx(0.6), 1, 2 / 3),
        (1, 1, 5, 1, 9, 0, 1 / 3),
    ]


def test_betting_lines_exclude_hands_ending_preflop(run_job):
    actions = played(*["1 CALL / 1 CHECK, 1 CALL"] * 2, "1 RAISE / 1 dance", "1 FOLD")
    assert run_job("betting_lines", player_actions=actions) == [
        (1, 1, "C/XC", 2, 2 / 3),
        (1, 2, "R/?", 1, 1 / 3),
    ]


def test_think_times_skip_duplicate_actions_and_first_action_per_street(run_job):
    timestamps = [NOON + timedelta(seconds=second) for second in (0, 1, 1, 4, 25, 99)]
    actions = played("2 CHECK, 1 CALL, 1 CALL, 1 CALL, 1 CALL / 1 CALL")
    actual = run_job(
        "think_times",
        player_actions=with_column_values(actions, event_timestamp=timestamps),
    )
    assert actual == [(1, "CALL", 3, 3_000, 21_000, 21_000, 1)]


def test_null_ante_forms_separate_blind_level(run_job):
    hands = [
        *[make_hand(0, [1, 2, -1])] * 2,
        make_hand(1, [1, 2, 3, 3]),
        make_hand(2, ante=None),
    ]
    first_ts, second_ts, third_ts = (NOON + timedelta(minutes=n) for n in range(3))
    assert run_job("blind_structure", hands=hands) == [
        (TOURNAMENT, None, 50, 100, None, 1, 0, 0, 0, third_ts, third_ts),
        (TOURNAMENT, None, 50, 100, 0, 2, 2.5, 1, 3, first_ts, second_ts),
    ]


def test_street_funnel_ignores_duplicate_actions_and_unknown_hands(run_job):
    hands = [make_hand(n, [1, 2]) for n in (1, 2)]
    actions = played("1 FOLD, 1 FOLD", "1 CALL 50, 2 CHECK / 2 BET 9, 1 FOLD", "1 FOLD")
    assert run_job("street_funnel", hands=hands, player_actions=actions) == [
        (TOURNAMENT, 2, 0, 2, 3, 1, None),
        (TOURNAMENT, 2, 1, 1, 2, 1, 0.5),
    ]


def test_flop_texture_is_independent_of_card_order(run_job):
    boards = ["As Ks 2d", "2d Ks As 9c", "7c 7d 7h", "As As 2d"]
    hands = [
        make_hand(n, community_cards=cards(board)) for n, board in enumerate(boards, 1)
    ]
    actions = played("1 CHECK / 1 BET 5, 2 RAISE 9", "1 RAISE 9 / 1 CHECK")
    assert run_job("flop_textures", hands=hands, player_actions=actions) == [
        ("7", 3, 1, 1, 0, 0, 0, 0),
        ("A", 2, 3, 2, 2, 1, 1, 0.5),
    ]


def test_split_pot_is_counted_when_opponent_cards_are_hidden(run_job):
    results = [
        *[
            make_showdown_result(1, 1, "As Ad"),
            make_showdown_result(1, 1, "As Ad"),
            make_showdown_result(1, 2, "Qd Kd"),
        ],
        *[make_showdown_result(2, 1, "Ah Ac"), make_showdown_result(2, 3)],
        *[make_showdown_result(3, 2, "Ks Qs"), make_showdown_result(3, 3)],
    ]
    results = with_column_values(results, hand_ranking=[1, 1, 2, 1, 1, 1, -1])
    assert run_job("starting_hand_results", hand_results=results) == [
        ("AA", "PREMIUM_PAIR", 2, 1, 2, 1, 1),
        ("KQs", "PREMIUM_CARDS", 1, 1, 0, 0, 0),
    ]


def test_tournament_finish_requires_valid_ranking(run_job):
    results = [
        make_showdown_result(n, 1, ranking=place)
        for n, place in enumerate([1, -1, 3, None, 5])
    ]
    assert run_job("tournament_finishes", hand_results=results * 2) == [
        (1, 3, 1, 2, 1, 3)
    ]


def test_retention_tracks_cohort_across_inactive_month(run_job):
    seatings = [(1, [1, 2]), (1, [1]), (3, [1, 3])]
    hands = [
        make_hand(n, seats, start_timestamp=datetime(2024, month, 31))
        for n, (month, seats) in enumerate(seatings)
    ]
    assert run_job("player_retention", hands=hands) == [
        (date(2024, 1, 1), 0, 2, 1),
        (date(2024, 1, 1), 2, 1, 0.5),
        (date(2024, 3, 1), 0, 1, 1),
    ]


def test_deck_fairness_counts_only_valid_flops(run_job):
    boards = ["As Ks 2d", "As 3c 4c Ks", "As As 2d"]
    hands = [
        make_hand(n, community_cards=cards(board)) for n, board in enumerate(boards)
    ]
    actual = {
        card: metrics for card, *metrics in run_job("deck_fairness", hands=hands * 2)
    }
    expected = 6 / 52
    stddev = (2 * 3 / 52 * 49 / 52) ** 0.5
    assert len(actual) == 52
    for card, observed in {"As": 2, "Ks": 1, "Qs": 0}.items():
        assert actual[card] == approx(
            [observed, expected, (observed - expected) / stddev]
        )
