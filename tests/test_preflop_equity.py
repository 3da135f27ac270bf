"""Test rank-based board counting against brute-force enumeration, and check its parallelism."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from handmill.analytics import preflop_equity
from handmill.operators.board_counting import SHARES_PER_POT, BoardCounter
from handmill.operators.hand_strength import card_bit, with_strength
from handmill.session import get_shuffle_partitions
from handmill.storage.scratch import materialize
from tests.builders import parse_betting_script, cards, frame, make_showdown_result


def test_board_counts_match_brute_force(spark):
    matchup = [
        cards(text) for text in ("As Ks", "Ah Kh", "Qs Qd", "7c 2d", "5s 4s", "Th 9d")
    ]
    boards = np.array(
        list(combinations(np.setdiff1d(range(52), matchup).tolist(), 5)), np.int8
    )
    boards_df = spark.createDataFrame(pa.table(dict(zip("abcde", boards.T))))
    seats_df = frame(
        spark,
        "seat int, x int, y int",
        [(n, *hole_cards) for n, hole_cards in enumerate(matchup)],
    )
    seven_cards_df = boards_df.selectExpr(
        "*", "monotonically_increasing_id() AS board"
    ).crossJoin(seats_df.hint("broadcast"))
    strength_df = with_strength(
        seven_cards_df, " | ".join(map(card_bit, "abcdexy")), "strength"
    )
    strength_table = strength_df.select("seat", "board", "strength").toArrow()
    sorted_table = strength_table.sort_by(
        [("seat", "ascending"), ("board", "ascending")]
    )
    strengths = sorted_table["strength"].to_numpy().reshape(len(matchup), -1)

    is_best = strengths == strengths.max(axis=0)
    winner_counts = [is_best.sum(axis=0)[win_mask] for win_mask in is_best]
    expected = [
        [(n == 1).sum(), (n > 1).sum(), (SHARES_PER_POT // n).sum()]
        for n in winner_counts
    ]
    assert BoardCounter(spark).count(matchup).tolist() == expected


def test_matchup_counting_uses_all_shuffle_partitions(spark, monkeypatch):
    rng = random.Random(5)
    actions = []
    results = []
    materialized_dfs = []
    for hand_id in range(200):
        dealt_cards = rng.sample(range(52), 4)
        actions += parse_betting_script(hand_id, "1 ALL_IN 9")
        results += [
            make_showdown_result(
                hand_id, p, hole_cards=dealt_cards[p::2], hand_ranking=1
            )
            for p in (0, 1)
        ]

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(preflop_equity, "materialize", materialize_spy)
    equity_df = preflop_equity.compute_preflop_equity(
        frame(spark, "player_actions", actions), frame(spark, "hand_results", results)
    )
    assert sum(row.equity for row in equity_df.collect()) == pytest.approx(200)
    (counts_df,) = (df for df in materialized_dfs if "tallies" in df.columns)
    assert len(counts_df.inputFiles()) == get_shuffle_partitions(spark)
