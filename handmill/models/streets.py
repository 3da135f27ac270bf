"""Intermediate tables at street grain, and per-action metrics."""

from pyspark.sql import DataFrame

from handmill.codes import STREET_NAMES
from handmill.functions.actions import (
    AGGRESSIVE,
    BET_OR_RAISE,
    CALL,
    CHECK,
    FOLD,
    VALID_STREET,
    PREFLOP,
    VOLUNTARY,
    street_name,
)
from handmill.functions.arithmetic import ratio
from handmill.functions.columns import any_flag, flag, is_in, named_exprs, only_if


def summarise_streets(staged_events: DataFrame, actions: DataFrame) -> DataFrame:
    """Aggregate pot range, player and action counts, bets and aggression per hand and street.

    Streets come from the phase reported on each event, so a hand's final action can produce a
    river row with no actions. All-ins don't count as aggressive here.
    """
    pots = (
        staged_events.where(f"hand_id IS NOT NULL AND {VALID_STREET}")
        .groupBy("hand_id", "phase")
        .agg(*named_exprs(starting_pot="min(pot)", ending_pot="max(pot)"))
    )
    agg_exprs = {
        "active_players": "count(DISTINCT player_id)",
        "total_actions": "count(*)",
        "aggressive_actions": f"count_if({BET_OR_RAISE})",
        "fold_actions": f"count_if({FOLD})",
        "total_bets": "sum(bet_chip)",
    }
    betting_stats = actions.groupBy("hand_id", "phase").agg(*named_exprs(**agg_exprs))
    return pots.join(betting_stats, ["hand_id", "phase"], "left").selectExpr(
        "hand_id",
        f"{street_name('phase')} AS phase_name",
        "starting_pot",
        "ending_pot",
        *(f"coalesce({column}, 0) AS {column}" for column in agg_exprs),
        f"{ratio('aggressive_actions', 'total_actions')} AS aggression_frequency",
    )


def flag_player_streets(actions: DataFrame) -> DataFrame:
    """Return one row per hand, player and street, with playing style flags and action counts.

    All-ins count as aggressive. A three-bet is any preflop raise or all-in that isn't the street's
    first action; a continuation bet is flop aggression by a player whose own last preflop action
    was aggressive. Actions outside the four streets are grouped into one row with no street name.

    All streets are aggregated as separate columns per hand and player, then unpivoted into rows.
    This gives the flop row access to the preflop aggregates without a self-join.
    """
    street_conditions = {
        name: f"phase = {phase}" for phase, name in enumerate(STREET_NAMES)
    }
    street_conditions["OTHER"] = f"{VALID_STREET} IS NOT TRUE"
    count_exprs = {
        f"on_{name}": f"""struct(
            count_if({condition}) AS actions,
            count_if({condition} AND {AGGRESSIVE}) AS aggressive,
            count_if({condition} AND {CALL}) AS passive)"""
        for name, condition in street_conditions.items()
    }
    is_subsequent_raise = (
        f"{is_in('action_name', ['RAISE', 'ALL_IN'])} AND action_order > 1"
    )
    preflop_order = only_if(f"{PREFLOP} AND action_name IS NOT NULL", "action_order")
    player_stats = actions.groupBy("hand_id", "player_id").agg(
        *named_exprs(
            entered=any_flag(f"{PREFLOP} AND {VOLUNTARY}"),
            raised_later=any_flag(f"{PREFLOP} AND {is_subsequent_raise}"),
            has_initiative=f"player_id IS NOT NULL AND max_by({AGGRESSIVE}, {preflop_order})",
            **count_exprs,
        )
    )
    street_stats = player_stats.selectExpr(
        "*", f"posexplode(array({', '.join(count_exprs)})) AS (phase, street)"
    )
    return street_stats.where("street.actions > 0").select(
        "hand_id",
        "player_id",
        *named_exprs(
            phase_name=street_name("phase"),
            is_vpip=flag(f"{PREFLOP} AND entered = 1"),
            is_pfr=flag(f"{PREFLOP} AND street.aggressive > 0"),
            is_3bet=flag(f"{PREFLOP} AND raised_later = 1"),
            aggressive_actions="street.aggressive",
            passive_actions="street.passive",
            cbet_flop=flag("phase = 1 AND street.aggressive > 0 AND has_initiative"),
        ),
    )


def compute_action_metrics(actions: DataFrame) -> DataFrame:
    """Compute the stack-to-pot ratio, bet size in big blinds and type flags for each action."""
    action_flags = {
        "aggressive_action": flag(AGGRESSIVE),
        "passive_action": flag(CALL),
        "check_action": flag(CHECK),
        "fold_action": flag(FOLD),
    }
    return actions.select(
        "hand_id",
        "phase",
        "action_order",
        "player_id",
        *named_exprs(
            stack_to_pot_ratio="try_divide(player_chip, pot)",
            pressure_index="try_divide(bet_chip, bb)",
            **action_flags,
            action_diversity=f"({' + '.join(action_flags.values())}) / {len(action_flags)}",
        ),
    )
