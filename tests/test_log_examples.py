"""Test the event log jobs on small inputs with manually computed expected results."""

from datetime import datetime

from handmill.functions.times import HOUR_MS
from tests.builders import (
    make_action_event,
    cards,
    deal,
    assign_event_ids,
    result,
    street,
)

ONE_SEGMENT_OF_EACH_STATUS = assign_event_ids(
    [
        make_action_event(0),
        *[deal(1_000), make_action_event(21_999), result(22_000, 1)],
        *[deal(30_900), make_action_event(51_000), result(52_000, 2)],
        deal(60_000),
        *[deal(70_000), result(71_000, 3), result(72_000, 4)],
    ]
)


def test_hand_segments_measure_gaps_in_clock_seconds_and_assign_status(run_job):
    assert run_job("hand_segments", api_events=ONE_SEGMENT_OF_EACH_STATUS) == [
        (1, 0, 1, 0, 0, 0, 0, None, None, "before_first_deal"),
        (1, 1, 3, 1, 1_000, 22_000, 20, 1, 1, "ok"),
        (1, 2, 3, 1, 30_900, 52_000, 21, 2, 2, "long_gap"),
        (1, 3, 1, 0, 60_000, 60_000, 0, None, None, "no_hand_id"),
        (1, 4, 3, 2, 70_000, 72_000, 0, 3, 4, "merged"),
    ]


def test_higher_gap_limit_retains_more_segments(run_job):
    assert run_job("gap_limit_sweep", api_events=ONE_SEGMENT_OF_EACH_STATUS) == [
        (1, 20, 3, 1, 2, 3, 0.25),
        (1, 30, 4, 0, 3, 0, 0),
        (1, 60, 4, 0, 3, 0, 0),
    ]


def test_final_action_adds_river_row_but_counts_on_previous_street(run_job):
    events = [
        deal(0, pot=150),
        make_action_event(1, "RAISE", bet_chip=300, pot=450),
        make_action_event(2, "ALL_IN", seat_index=1, bet_chip=200, pot=650),
        make_action_event(3, "FOLD", seat_index=2, phase=3, next_action_seat=-2),
        result(4, 7),
    ]
    assert run_job("int_hand_streets", api_events=assign_event_ids(events)) == [
        (7, "PREFLOP", 150, 650, 3, 3, 1, 1, 500, 1 / 3),
        (7, "RIVER", 0, 0, 0, 0, 0, 0, 0, 0),
    ]


def test_returning_to_earlier_phase_starts_new_run(run_job):
    events = [
        deal(0),
        make_action_event(1),
        street(2, 1, "As Ks Qs"),
        make_action_event(3),
        result(4, 7),
    ]
    assert run_job("street_boundaries", api_events=assign_event_ids(events)) == [
        (0, 7, 0, 1, 0, 1),
        (1, 7, 0, 0, 1, 1),
        (2, 7, 1, 1, 1, 2),
        (3, 7, 0, 1, 1, 3),
    ]


def test_timestamp_collisions_are_per_capture_and_distinguish_empty_from_null(run_job):
    events = [
        make_action_event(5),
        deal(5),
        make_action_event(5),
        make_action_event(5, capture_id=2),
    ]
    events += [result(9, 1), result(9, 1, community_cards=[])]
    assert run_job("timestamp_collisions", api_events=assign_event_ids(events)) == [
        (1, 5, 3, 2, [304, 303, 304], 9),
        (1, 9, 2, 2, [306, 306], 4),
    ]


def test_sequence_audit_validates_type_and_seat_against_previous_event(run_job):
    events = [
        make_action_event(0, next_action_seat=-2),
        result(1, 7),
        deal(2, next_action_seat=2),
    ]
    events += [make_action_event(3, next_action_seat=-1), make_action_event(4), deal(5)]
    assert run_job("event_sequence_audit", api_events=assign_event_ids(events)) == [
        (0, 1, None, 304, 303, None, "wrong_type"),
        (3, 1, 2, 304, 304, 2, "wrong_seat"),
        (4, 1, 3, 304, 305, None, "wrong_type"),
    ]


def test_latest_hand_result_keeps_entire_latest_row_including_nulls(run_job):
    events = [
        result(5, 7, community_cards=[1]),
        result(5, 7, capture_id=2),
        result(None, 7, community_cards=[2]),
    ]
    actual = run_job("latest_hand_result", api_events=assign_event_ids(events))
    assert actual == [(7, 1, 2, 5, None, None, 3, 2)]


def test_events_are_out_of_order_only_across_uploads_and_late_only_after_one_hour(
    run_job,
):
    one_am, two_am, three_am = (datetime(1970, 1, 1, hour) for hour in (1, 2, 3))
    events = [
        make_action_event(HOUR_MS, loaded_at=one_am),
        make_action_event(0, loaded_at=one_am),
        make_action_event(1, loaded_at=two_am),
    ]
    events.append(deal(None, loaded_at=three_am))
    actual = run_job("late_event_report", api_events=assign_event_ids(events))
    assert actual == [(1, 4, 1, three_am, 2 * HOUR_MS - 1, 1, 1)]


def test_complete_boards_combine_latest_street_cards_with_runout(run_job):
    events = [deal(0), street(1, 1, "2s 3s 4s"), street(2, 1, "As Td 9c")]
    events += [result(3, 7, community_cards=[0, -1]), deal(4), result(5, 8)]
    assert run_job("complete_boards", api_events=assign_event_ids(events)) == [
        (7, 3, 2, [48, 34, 31, 0, -1], "As Td 9c 2s"),
        (8, 0, 0, [], ""),
    ]


def test_duplicate_events_do_not_double_count_games_or_deals(run_job):
    notifications = [(10, 307), (10, 307), (15, 317), (30, 309), (40, 307), (41, 301)]
    events = [
        {"timestamp_ms": ms, "api_type_id": type_id} for ms, type_id in notifications
    ]
    events += [deal(0, bb=900), deal(10), deal(20, bb=200), deal(20, bb=200)]
    assert run_job("capture_games", api_events=assign_event_ids(events)) == [
        (1, 1, 10, 30, 2, 1, 0, 200, "TOURNAMENT"),
        (1, 2, 40, None, 0, 0, 1, None, None),
    ]


def test_recording_player_is_identified_by_shown_cards(run_job):
    showdown_results = [{"user_id": 12, "hole_cards": cards("As Ks")}]
    events = [
        *[
            deal(0, hole_cards=cards("As Ks")),
            *[make_action_event(1, "CALL", seat_index=1)] * 2,
        ],
        result(2, 1, results=showdown_results),
        *[
            deal(10, hole_cards=cards("Kh Ah")),
            make_action_event(11, "RAISE"),
            result(12, 2),
        ],
        *[deal(20, hole_cards=cards("2c 2d"), seat_user_ids=[11]), result(21, 3)],
    ]
    assert run_job("own_starting_ranges", api_events=assign_event_ids(events)) == [
        (1, "AKs", 12, 2, 1)
    ]


def test_clock_offsets_use_earliest_result_per_capture_and_hand(run_job):
    events = [result(100, 7), result(200, 8), result(900, 8), result(300, 9)]
    events += [result(150, 7, capture_id=2), result(190, 8, capture_id=2)]
    assert run_job("capture_clock_offsets", api_events=assign_event_ids(events)) == [
        (2, 1, 2, -10, 20, 50)
    ]


def test_column_profile_measures_values_lengths_and_timestamps(run_job):
    events = assign_event_ids(
        [deal(-4), deal(None, seat_user_ids=[]), make_action_event(9)]
    )
    empty_tables = dict.fromkeys(
        ["event_files", "hands", "player_actions", "hand_results"], []
    )
    profiles = {
        row[:2]: row[2:]
        for row in run_job("column_profile", api_events=events, **empty_tables)
    }
    assert profiles["api_events", "timestamp_ms"] == (3, 1, "value", -4, 9)
    assert profiles["api_events", "seat_user_ids"] == (3, 1, "length", 0, 6)
    assert profiles["hands", "start_timestamp"] == (0, 0, "epoch_ms", None, None)
