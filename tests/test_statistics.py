"""Tests for downstream models and analytics, using handcrafted hands and explicit expected rows."""

from datetime import timedelta

from handmill.analytics import aggression, audits, habits, money
from handmill.models import mart
from handmill.models.player_hands import (
    BY_TIME,
    aggregate_player_actions,
    describe_player_hands,
)
from handmill.models.streets import flag_player_streets
from tests.builders import (
    NOON,
    parse_betting_script,
    cards,
    frame,
    make_hand,
    make_showdown_result,
)
from tests.comparing import collect_sorted_rows


def make_staging_dfs(spark, hands, actions, results):
    return (
        frame(spark, "hands", hands),
        frame(spark, "player_actions", actions),
        frame(spark, "hand_results", results),
    )


def test_cbet_definitions_differ_when_raiser_calls_three_bet(spark):
    actions = frame(
        spark,
        "player_actions",
        parse_betting_script(1, "1 RAISE, 2 RAISE, 1 CALL / 1 BET, 2 FOLD"),
    )
    flop_df = flag_player_streets(actions).where("phase_name = 'FLOP'")

    assert collect_sorted_rows(flop_df, "player_id", "cbet_flop") == [(1, 0), (2, 0)]
    assert collect_sorted_rows(
        aggregate_player_actions(actions), "player_id", "cbet_flop", "is_3bet"
    ) == [
        (1, 1, 0),
        (2, 0, 0),
    ]
    assert collect_sorted_rows(
        aggregate_player_actions(actions, BY_TIME), "player_id", "is_3bet"
    ) == [(1, 0), (2, 1)]
    three_bet_df = aggression.compute_three_bet_stats(actions)
    assert collect_sorted_rows(three_bet_df, "player_id", "three_bets", "faced") == [
        (1, 0, 1),
        (2, 1, 0),
    ]


def test_null_player_id_is_not_flagged_as_cbet(spark):
    actions = frame(
        spark,
        "player_actions",
        parse_betting_script(1, "1 RAISE / 2 BET", player_id=None),
    )
    assert collect_sorted_rows(flag_player_streets(actions), "is_pfr", "cbet_flop") == [
        (0, 0),
        (1, 0),
    ]


def test_mart_requires_ten_hands_and_counts_only_tournament_results(spark):
    hands = [
        make_hand(n, game_type="TOURNAMENT" if n < 10 else "RING_GAME")
        for n in range(29)
    ]
    player_by_hand = {n: 1 + n // 10 for n in range(29)}
    actions = [
        a
        for n, p in player_by_hand.items()
        for a in parse_betting_script(n, f"{p} RAISE 30 / {p} BET 10")
    ]
    results = [
        make_showdown_result(n, p, "As Ad", reward_chip=100)
        for n, p in player_by_hand.items()
    ]
    hands, actions, results = make_staging_dfs(spark, hands * 2, actions, results * 2)
    input_dfs = (
        hands,
        flag_player_streets(actions),
        describe_player_hands(hands, actions, results),
    )

    def collect_player_stats(**options):
        ratios_df = mart.compute_player_ratios(
            mart.aggregate_player_stats(*input_dfs, **options)
        )
        return collect_sorted_rows(
            ratios_df,
            "player_id",
            "flopcb_ratio",
            "aggression_factor",
            "total_profit",
            "roi",
        )

    assert collect_player_stats() == [(1, 1.0, 0.0, 2000, 2.5), (2, 0.0, 0.0, 0, 0.0)]
    assert collect_player_stats(once_per_hand=True)[0] == (1, 1.0, 0.0, 1000, 2.5)


def test_side_pots_split_at_all_in_and_include_folded_contributions(spark):
    hands = [make_hand(1, [1, 2, 3, 4, 5, -1], ante=10)]
    script = (
        "4 ALL_IN 200, 5 FOLD, 1 RAISE 500, 2 CALL 450, 3 CALL 400 / 3 BET 70, 3 FOLD"
    )
    rank_by_player = {4: 1, 1: 2, 2: 2, 3: -1}
    results = [
        make_showdown_result(1, player, hand_ranking=rank)
        for player, rank in rank_by_player.items()
    ]
    ledger_df = money.build_ledger(
        *make_staging_dfs(spark, hands, parse_betting_script(1, script), results)
    )

    assert collect_sorted_rows(ledger_df, "player_id", "forced", "invested") == [
        (1, 10, 510),
        (2, 60, 510),
        (3, 110, 580),
        (4, 10, 210),
        (5, 10, 10),
    ]
    assert collect_sorted_rows(money.split_pots(ledger_df)) == [
        (1, 0, 210, 850, 3, [4]),
        (1, 1, 510, 970, 2, [1, 2]),
    ]


def test_drawdown_includes_opening_balance_and_break_even_hand_ends_streak(spark):
    net_amounts = [-5, -1, 0, -1, -1, -1, 12, -2]
    schema = "player_id long, start_timestamp timestamp_ntz, hand_id long, net long, net_mbb long"
    ledger_df = frame(
        spark, schema, [(1, NOON, n, net, net) for n, net in enumerate(net_amounts)]
    )
    assert collect_sorted_rows(money.compute_bankroll_stats(ledger_df)) == [
        (1, 8, 1, 3, 9, 3)
    ]


def test_rolling_stats_use_previous_100_hands_across_slices(spark, sliced):
    vpip_flags = [n % 7 < 2 or n > 300 for n in range(450)]
    hands = [
        make_hand(n, start_timestamp=NOON - timedelta(hours=450 - n))
        for n in range(450)
    ]
    actions = [
        parse_betting_script(n, "1 CALL" if is_vpip else "1 FOLD")[0]
        for n, is_vpip in enumerate(vpip_flags)
    ]

    rolling_stats_df = habits.compute_rolling_player_stats(
        *make_staging_dfs(spark, hands, actions, [])[:2]
    )
    trailing_windows = [vpip_flags[max(n - 100, 0) : n] for n in range(450)]
    assert collect_sorted_rows(
        rolling_stats_df, "prior_hands", "prior_vpip", "recent_vpip_rate"
    ) == [
        (n, sum(vpip_flags[:n]), sum(window) / len(window) if n >= 10 else None)
        for n, window in enumerate(trailing_windows)
    ]


def test_betting_audit_flags_each_rule_violation(spark):
    script = (
        "1 CALL 100, 2 FOLD 5 / 1 BET 60, 3 RAISE 119, 2 CHECK, 1 RAISE 178, 3 ALL_IN 9"
    )
    actions = frame(
        spark, "player_actions", parse_betting_script(1, script, player_chip=1)
    )
    assert collect_sorted_rows(
        audits.audit_betting(actions), "phase", "action_order", "rule"
    ) == [
        (0, 2, "paid_check_or_fold"),
        (1, 1, "small_bet"),
        (1, 2, "small_raise"),
        (1, 3, "acts_after_exit"),
        (1, 5, "all_in_keeps_chips"),
    ]


def test_card_audit_ignores_duplicate_rows_and_hidden_cards(spark):
    hands = [make_hand(1, community_cards=cards("As Kd 2c") + [52])] * 2
    results = [
        make_showdown_result(1, 7, "As 9h"),
        *[make_showdown_result(1, 8, hole_cards=[-1, -1, 5])] * 2,
    ]
    hands, _, results = make_staging_dfs(spark, hands, [], results)
    assert collect_sorted_rows(audits.audit_cards(hands, results)) == [
        (1, 48, "dealt_twice", 1, 1, [7]),
        (1, 52, "not_a_card", 1, 0, []),
    ]
