"""The intermediate table at hand grain."""

from pyspark.sql import DataFrame

from handmill.functions.actions import BET_OR_RAISE, CALL, CHECK, PREFLOP, VOLUNTARY
from handmill.functions.arithmetic import total
from handmill.functions.cards import cards_text
from handmill.functions.columns import any_flag, is_in, named_exprs, only_if
from handmill.sources.inputs import deduplicate_hands, deduplicate_results


def summarise_hands(
    hands: DataFrame, actions: DataFrame, results: DataFrame
) -> DataFrame:
    """Return one row per hand: board, final pot, active players, winners and streets played.

    Columns derived from actions or results are null when the hand has none.

    Each task partially aggregates its actions into per-hand sets, whose size depends on the number
    of players and streets rather than rows. The actions are therefore read and shuffled only once.
    """
    # A preflop check counts as participation only for the big blind.
    checking_bb_players = (
        "filter(preflop_checks, check -> check.seat_index = bb_seat).player_id"
    )
    participant_count = (
        f"array_size(array_compact(array_union(players, {checking_bb_players})))"
    )
    # Actions may be missing, so the results and any call (implying two players) set a lower bound.
    active_players = f"greatest({participant_count}, 2 * was_contested, paid_players)"
    joined = (
        deduplicate_hands(hands)
        .join(_aggregate_betting(actions), "hand_id", "left")
        .join(_aggregate_outcomes(deduplicate_results(results)), "hand_id", "left")
    )
    return joined.selectExpr(
        "hand_id",
        "start_timestamp",
        "game_type",
        "button_seat",
        "sb_seat",
        "bb_seat",
        "bb",
        "community_cards",
        f"{cards_text('community_cards')} AS community_cards_str",
        "final_pot",
        f"{only_if('players IS NOT NULL', active_players)} AS active_players",
        "vpip_players",
        "pfr_players",
        "players_at_showdown",
        "winners AS winners_at_showdown",
        "winners AS winners_count",
        "last_phase",
        "total_phases",
        "betting_phases",
        "total_profit",
        "winning_hand_strength",
    )


def _aggregate_betting(actions: DataFrame) -> DataFrame:
    """Aggregate actions per hand using sets, as multiple DISTINCT counts would expand the rows."""

    def collect_distinct(value: str, condition: str = "true") -> str:
        return f"collect_set({only_if(condition, value)})"

    def count_distinct(value: str, condition: str = "true") -> str:
        return f"bigint(array_size({collect_distinct(value, condition)}))"

    return actions.groupBy("hand_id").agg(
        *named_exprs(
            players=collect_distinct(
                "player_id", f"{VOLUNTARY} OR {CHECK} AND phase > 0"
            ),
            preflop_checks=collect_distinct(
                "struct(player_id, seat_index)", f"{PREFLOP} AND {CHECK}"
            ),
            vpip_players=count_distinct(
                "player_id", f"{PREFLOP} AND ({BET_OR_RAISE} OR {CALL})"
            ),
            pfr_players=count_distinct("player_id", f"{PREFLOP} AND {BET_OR_RAISE}"),
            was_contested=any_flag(is_in("action_name", ["CALL", "ALL_IN"])),
            last_phase="max(phase)",
            total_phases=count_distinct("phase"),
            betting_phases=count_distinct("phase", BET_OR_RAISE),
        )
    )


def _aggregate_outcomes(results: DataFrame) -> DataFrame:
    return results.groupBy("hand_id").agg(
        *named_exprs(
            players_at_showdown="count(*)",
            paid_players="count(reward_chip)",
            winners="count_if(reward_chip > 0)",
            final_pot="sum(reward_chip)",
            total_profit=total("reward_chip"),
            winning_hand_strength="max(hand_ranking)",
        )
    )
