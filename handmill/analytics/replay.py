"""Replay each hand to reconstruct the betting state at every action."""

from pyspark.sql import DataFrame

from handmill.functions.actions import FOLD, VALID_STREET, PLAY_ORDER, PREFLOP
from handmill.functions.columns import flag, named_exprs, only_if
from handmill.functions.seats import player_at, seated_players
from handmill.operators.ordered_scan import (
    Frame,
    OrderedScan,
    group_max,
    running_max,
    running_sum,
)
from handmill.sources.inputs import deduplicate_hands


def replay_hands(hands: DataFrame, actions: DataFrame) -> DataFrame:
    """Compute the amount to call, pot odds and active players per action with a known player and hand.

    `level` is the street total to match, including blinds. `effective_action` classifies an all-in
    as a call, bet or raise. Null amounts are treated as 0.

    Each hand's row is unioned with its actions and sorted first, avoiding a join and its shuffle.
    """
    setup_expr = f"""struct(
        {seated_players("seat_user_ids")} AS players,
        {player_at("seat_user_ids", "sb_seat")} AS sb_player, nvl(sb, 0) AS sb,
        {player_at("seat_user_ids", "bb_seat")} AS bb_player, nvl(bb, 0) AS bb)"""
    setup_rows = deduplicate_hands(hands).selectExpr(
        "hand_id", "-1L AS phase", f"{setup_expr} AS setup"
    )
    action_rows = actions.where(f"{VALID_STREET} AND player_id IS NOT NULL").selectExpr(
        "hand_id",
        *PLAY_ORDER,
        "player_id",
        "action_name",
        "nvl(bet_chip, 0) AS chips",
        "nvl(pot, 0) - nvl(bet_chip, 0) AS pot_before",
    )
    posted_blinds = " + ".join(
        f"if({PREFLOP} AND player_id = deal.{blind}_player, deal.{blind}, 0)"
        for blind in ("sb", "bb")
    )
    betting_state = (
        OrderedScan.over(
            action_rows.unionByName(setup_rows, True), ["hand_id"], PLAY_ORDER
        )
        .add(deal=group_max("setup"))
        .where("deal IS NOT NULL AND setup IS NULL")
        .add(within=["player_id"], own_folds=running_sum(flag(FOLD)))
        .add(within=["player_id", "phase"], own_bets=running_sum("chips"))
        .derive(
            total=f"own_bets + {posted_blinds}",
            leaves=flag(
                f"{FOLD} AND own_folds = 1 AND array_contains(deal.players, player_id)"
            ),
        )
        .add(gone=running_sum("leaves", Frame.BEFORE_ROW))
        .add(within=["phase"], highest_total=running_max("total", Frame.BEFORE_ROW))
        .derive(level=f"greatest(0, {only_if(PREFLOP, 'deal.bb')}, highest_total)")
        .derive(to_call="greatest(level - (total - chips), 0)")
    )
    return betting_state.rows.select(
        "hand_id",
        *PLAY_ORDER,
        "player_id",
        "level",
        "to_call",
        *named_exprs(
            pot_odds=only_if(
                "to_call > 0 AND pot_before > 0", "to_call / (pot_before + to_call)"
            ),
            players_in="int(array_size(deal.players) - gone)",
            effective_action="""
                CASE WHEN action_name IS DISTINCT FROM 'ALL_IN' THEN action_name
                     WHEN chips <= to_call THEN 'CALL'
                     WHEN level = 0 THEN 'BET'
                     ELSE 'RAISE'
                END""",
        ),
    )
