"""Test the staging models on manually built event logs with explicit expected rows."""

from handmill.models import staging
from handmill.models.segments import StartRule
from tests.builders import (
    make_action_event,
    cards,
    deal,
    make_events_df,
    result,
    street,
)
from tests.comparing import collect_sorted_rows


def test_drops_hand_when_action_gap_crosses_more_than_twenty_second_boundaries(spark):
    before_first_deal = [make_action_event(0), result(10, 1)]
    almost_21_seconds = [deal(100_000), make_action_event(120_999), result(121_000, 2)]
    just_over_20_seconds = [
        deal(200_999),
        make_action_event(221_000),
        result(221_001, 3),
    ]
    late_result = [deal(300_000), make_action_event(301_000), result(399_000, 4)]
    events_df = make_events_df(
        spark,
        before_first_deal + almost_21_seconds + just_over_20_seconds + late_result,
    )

    def collect_staged_hands(**options):
        staged_df = staging.stage_hand_events(events_df, **options)
        return collect_sorted_rows(
            staged_df.select(
                "hand_id", "hand_sequence", "max_action_interval"
            ).distinct()
        )

    assert collect_staged_hands() == [(2, 1, 20), (4, 3, 1)]
    assert collect_staged_hands(max_gap_seconds=30) == [
        (2, 1, 20),
        (3, 2, 21),
        (4, 3, 1),
    ]


def test_events_at_deal_timestamp_are_assigned_to_its_hand_without_duplication(spark):
    events = [
        deal(0),
        result(5, 1),
        deal(5),
        deal(5),
        result(9, 2),
        deal(3, capture_id=2),
    ]
    staged_df = staging.stage_hand_events(make_events_df(spark, events))
    assert collect_sorted_rows(
        staged_df, "event_id", "hand_sequence", "hand_id", "pot"
    ) == [
        (0, 1, None, 0),
        *[(event_id, 3, 1, 0) for event_id in (1, 2, 3, 4)],
        (5, 1, None, 0),
    ]


def test_second_deal_starts_new_hand_only_under_default_rule(spark):
    events_df = make_events_df(
        spark,
        [deal(0), result(1, 1), deal(2), make_action_event(3), deal(4), result(5, 2)],
    )

    def collect_start_events(rule):
        hands_df = staging.stage_hands(
            staging.stage_hand_events(events_df, start_rule=rule)
        )
        return collect_sorted_rows(hands_df, "hand_id", "source_event_id")

    assert collect_start_events(StartRule.EVERY_DEAL) == [(1, 0), (2, 4)]
    assert collect_start_events(StartRule.FIRST_DEAL_AFTER_RESULT) == [(1, 0), (2, 2)]


def test_board_falls_back_to_result_cards_only_if_no_street_was_dealt(spark):
    no_flop = [deal(0, next_blind_unix_seconds=-1), result(1, 1, community_cards=[])]
    preflop_all_in = [deal(10), result(11, 2, community_cards=cards("2s 3s 4s 5s 6s"))]
    flop_all_in = [deal(20), street(21, 1, "2c 2d 2h"), street(22, 1, "As Td 9c")]
    events = [
        *no_flop,
        *preflop_all_in,
        *flop_all_in,
        result(23, 3, community_cards=[0, 4]),
    ]

    hands_df = staging.stage_hands(
        staging.stage_hand_events(make_events_df(spark, events))
    )
    assert collect_sorted_rows(
        hands_df, "hand_id", "game_type", "community_cards_str"
    ) == [
        (1, "RING_GAME", None),
        (2, "TOURNAMENT", ["2s", "3s", "4s", "5s", "6s"]),
        (3, "TOURNAMENT", ["As", "Td", "9c"]),
    ]


def test_last_action_inherits_street_from_previous_action(spark):
    last_action_fields = {"phase": 3, "next_action_seat": -2}
    single_action = [
        deal(0),
        make_action_event(1, "FOLD", seat_index=3, **last_action_fields),
        result(2, 1),
    ]
    ends_on_flop = [
        deal(10),
        make_action_event(11, "CALL", seat_index=9),
        make_action_event(12, "BET", phase=1, seat_index=1),
    ]
    events = [
        *single_action,
        *ends_on_flop,
        make_action_event(13, "FOLD", **last_action_fields),
        result(14, 2),
    ]

    actions_df = staging.stage_player_actions(
        staging.stage_hand_events(make_events_df(spark, events))
    )
    assert collect_sorted_rows(
        actions_df, "hand_id", "phase", "action_order", "player_id", "action_name"
    ) == [
        (1, 0, 1, -1, "FOLD"),
        (2, 0, 1, None, "CALL"),
        (2, 1, 1, 12, "BET"),
        (2, 1, 2, 11, "FOLD"),
    ]


def test_duplicate_results_are_staged_then_deduplicated(spark):
    entries = [
        {"user_id": 11, "hole_cards": [48, -1], "reward_chip": 5},
        {"user_id": 11, "hole_cards": [], "reward_chip": 6},
        {"user_id": None},
    ]
    events_df = make_events_df(
        spark, [result(None, 1, results=entries)] * 2 + [result(3, 2, results=[])]
    )

    results_df = staging.stage_hand_results(events_df)
    assert (
        collect_sorted_rows(results_df, "hole_cards_str")
        == [(None,)] * 2 + [([],)] * 2 + [(["As"],)] * 2
    )
    assert collect_sorted_rows(
        staging.deduplicate_staged_results(results_df), "player_id", "reward_chip"
    ) == [(11, 5)]
