"""Raise and fold rates, measured against each player's actual opportunities."""

from pyspark.sql import DataFrame

from handmill.functions.actions import (
    AGGRESSIVE,
    BET_OR_RAISE,
    CALL,
    CHECK,
    FLOP,
    FOLD,
    PLAY_ORDER,
    POSTFLOP,
    PREFLOP,
    VOLUNTARY,
)
from handmill.functions.arithmetic import ratio
from handmill.functions.columns import (
    any_flag,
    flag,
    is_in,
    literal,
    named_exprs,
    only_if,
)
from handmill.functions.seats import cutoff_seat
from handmill.models.player_hands import STYLE_FLAGS, aggregate_player_actions
from handmill.models.streets import flag_player_streets
from handmill.operators.ordered_scan import (
    Frame,
    OrderedScan,
    lag,
    running_max,
    running_min,
    running_sum,
)
from handmill.sources.inputs import deduplicate_hands

_LATE_POSITIONS = ("CO", "BTN", "SB")
_PREFLOP_RAISE_EXPR = only_if(
    f"{PREFLOP} AND {AGGRESSIVE}", "struct(action_order, player_id)"
)


def aggregate_player_hands(actions: DataFrame, **hand_aggs: str) -> DataFrame:
    """Aggregate actions per hand and player, then sum per player. Null player ids are excluded."""
    player_actions = actions.where("player_id IS NOT NULL")
    per_hand = player_actions.groupBy("hand_id", "player_id").agg(
        *named_exprs(**hand_aggs)
    )
    return per_hand.groupBy("player_id").agg(
        *named_exprs(**{name: f"sum({name})" for name in hand_aggs})
    )


def compute_three_bet_stats(actions: DataFrame) -> DataFrame:
    """Compute each player's 3-bet rate, and their fold-to-3-bet rate as the opening raiser."""
    scan = (
        OrderedScan.over(actions.where(PREFLOP), ["hand_id"], ["action_order"])
        .add(
            raises=running_sum(flag(AGGRESSIVE), Frame.BEFORE_ROW),
            opener=running_min(_PREFLOP_RAISE_EXPR, Frame.BEFORE_ROW),
            latest=running_max(_PREFLOP_RAISE_EXPR, Frame.BEFORE_ROW),
        )
        .derive(is_raised="latest.player_id IS DISTINCT FROM player_id")
        .derive(
            can_three_bet="is_raised AND raises = 1",
            faces_three_bet="is_raised AND raises = 2 AND opener.player_id = player_id",
        )
    )
    counts = aggregate_player_hands(
        scan.rows,
        hand_count=any_flag("true"),
        chances=any_flag("can_three_bet"),
        three_bets=any_flag(f"can_three_bet AND {AGGRESSIVE}"),
        faced=any_flag("faces_three_bet"),
        folds=any_flag(f"faces_three_bet AND {FOLD}"),
    )
    rates = named_exprs(
        three_bet_rate=ratio("three_bets", "chances"), fold_rate=ratio("folds", "faced")
    )
    return counts.select("*", *rates)


def compute_continuation_bet_stats(actions: DataFrame) -> DataFrame:
    """Compute each player's c-bet (flop bet by the last preflop raiser) and fold-to-c-bet rates."""
    scan = (
        OrderedScan.over(actions.where(f"{PREFLOP} OR {FLOP}"), ["hand_id"], PLAY_ORDER)
        .add(leader=running_max(_PREFLOP_RAISE_EXPR))
        .where(FLOP)
        .derive(leads="coalesce(leader.player_id = player_id, false)")
        .add(cbet_is_made=running_max(f"leads AND {AGGRESSIVE}"))
        .derive(faces_cbet="cbet_is_made AND NOT leads")
    )
    counts = aggregate_player_hands(
        scan.rows,
        flops=any_flag("true"),
        chances=any_flag("leads"),
        cbets=any_flag(f"leads AND {AGGRESSIVE}"),
        faced=any_flag("faces_cbet"),
        folds=flag(f"min_by({FOLD}, {only_if('faces_cbet', 'action_order')})"),
    )
    rates = named_exprs(
        cbet_rate=ratio("cbets", "chances"), fold_rate=ratio("folds", "faced")
    )
    return counts.select("*", *rates)


def compare_flag_definitions(actions: DataFrame) -> DataFrame:
    """Count matches and mismatches between per-street and per-hand style flags, by player and flag."""
    street_flags = (
        flag_player_streets(actions)
        .groupBy("hand_id", "player_id")
        .agg(
            *named_exprs(
                **{f"street_{style}": f"max({style})" for style in STYLE_FLAGS}
            )
        )
    )
    cases = {
        "in_both": (1, 1),
        "street_only": (1, 0),
        "hand_only": (0, 1),
        "in_neither": (0, 0),
    }

    def build_counts_expr(style: str) -> str:
        counts = (
            f"count_if(street_{style} = {street_value} AND {style} = {hand_value}) AS {case}"
            for case, (street_value, hand_value) in cases.items()
        )
        return f"struct({literal(style)} AS flag, {', '.join(counts)})"

    return (
        aggregate_player_actions(actions)
        .join(street_flags, ["hand_id", "player_id"])
        .groupBy("player_id")
        .agg(
            *named_exprs(
                tallies=f"array({', '.join(map(build_counts_expr, STYLE_FLAGS))})"
            )
        )
        .selectExpr("player_id", "inline(tallies)")
    )


def compute_blind_steal_stats(hands: DataFrame, actions: DataFrame) -> DataFrame:
    """Compute each player's blind steal and fold-to-steal rates.

    A steal is a raise from the cutoff, button or small blind into an unopened pot. A blind faces
    a steal if only the raiser has entered the pot so far. The cutoff is the last occupied seat
    before the button, unless that seat posts a blind.
    """

    def build_position_expr(seat_col: str) -> str:
        return f"""CASE {seat_col} WHEN button_seat THEN 'BTN' WHEN sb_seat THEN 'SB'
            WHEN bb_seat THEN 'BB' WHEN cutoff THEN 'CO' END"""

    hands_with_cutoff = deduplicate_hands(
        hands.select("*", *named_exprs(cutoff=cutoff_seat("seat_user_ids")))
    )
    preflop_actions = (
        OrderedScan.over(actions.where(PREFLOP), ["hand_id"], ["action_order"])
        .add(
            entries=running_sum(flag(VOLUNTARY), Frame.BEFORE_ROW),
            raisers_seat=running_max(
                only_if(AGGRESSIVE, "seat_index"), Frame.BEFORE_ROW
            ),
        )
        .rows.select(
            "hand_id",
            "player_id",
            "seat_index",
            "action_name",
            "raisers_seat",
            *named_exprs(entries="least(entries, 2)"),
        )
        .distinct()
    )
    actions_with_position = preflop_actions.join(hands_with_cutoff, "hand_id").select(
        "*",
        *named_exprs(
            position=build_position_expr("seat_index"),
            raiser=build_position_expr("raisers_seat"),
        ),
    )
    can_steal = f"entries = 0 AND {is_in('position', _LATE_POSITIONS)}"
    faces_steal = f"""entries = 1 AND {is_in("raiser", _LATE_POSITIONS)}
        AND position IN ('SB', 'BB') AND position <> raiser"""
    counts = aggregate_player_hands(
        actions_with_position,
        hand_count=any_flag("true"),
        chances=any_flag(can_steal),
        steals=any_flag(f"{can_steal} AND {AGGRESSIVE}"),
        faced=any_flag(faces_steal),
        folds=any_flag(f"{faces_steal} AND {FOLD}"),
    )
    rates = named_exprs(
        steal_rate=ratio("steals", "chances"), fold_rate=ratio("folds", "faced")
    )
    return counts.select("*", *rates)


def compute_check_raise_stats(actions: DataFrame) -> DataFrame:
    """Count check-raises, check-calls and check-folds per player and street.

    An all-in counts as a raise if it exceeds the amount to match, and as a call otherwise.
    """
    is_all_in = "action_name = 'ALL_IN'"
    responses = (
        OrderedScan.over(
            actions.where(POSTFLOP), ["hand_id", "phase"], ["action_order"]
        )
        .add(within=["player_id"], street_total=running_sum("bet_chip"))
        .add(
            bets=running_sum(flag(AGGRESSIVE), Frame.BEFORE_ROW),
            to_match=running_max("street_total", Frame.BEFORE_ROW),
        )
        .where("player_id IS NOT NULL")
        .add(within=["player_id"], bets_at_check=lag(only_if(CHECK, "bets")))
        .where("bets_at_check = 0 AND bets > 0")
        .derive(is_raise=f"{BET_OR_RAISE} OR {is_all_in} AND street_total > to_match")
    )
    return responses.rows.groupBy("player_id", "phase").agg(
        *named_exprs(
            chances="count(*)",
            raises="count_if(is_raise)",
            calls=f"count_if({CALL} OR {is_all_in} AND NOT is_raise)",
            folds=f"count_if({FOLD})",
            check_raise_rate="count_if(is_raise) / count(*)",
        )
    )
