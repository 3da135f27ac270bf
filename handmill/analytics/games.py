"""Game-level statistics: blind schedules, street funnels and betting by flop texture."""

from pyspark.sql import DataFrame

from handmill.functions.actions import AGGRESSIVE, FLOP, FOLD, VALID_STREET
from handmill.functions.arithmetic import ratio, total
from handmill.functions.cards import rank_letter, rank_of, suit_of
from handmill.functions.columns import any_flag, named_exprs, only_if
from handmill.functions.seats import seated_players
from handmill.operators.hand_strength import card_set
from handmill.sources.inputs import deduplicate_hands

_SEATED_PLAYERS = seated_players("seat_user_ids")


def summarize_blind_levels(hands: DataFrame) -> DataFrame:
    """Summarize hand counts, table sizes and players by game type, level, blinds and ante."""
    seats = (
        deduplicate_hands(hands)
        .select("*", *named_exprs(seated=_SEATED_PLAYERS))
        .selectExpr("*", "posexplode_outer(seated) AS (seat, player_id)")
        # Set table_size only on the first exploded row so each hand is counted once.
        .select(
            "*",
            *named_exprs(
                table_size=only_if("coalesce(seat, 0) = 0", "array_size(seated)")
            ),
        )
    )
    return seats.groupBy("game_type", "current_blind_lv", "sb", "bb", "ante").agg(
        *named_exprs(
            hand_count="count(table_size)",
            avg_seated="avg(table_size)",
            heads_up_hands="count_if(table_size = 2)",
            players="count(DISTINCT player_id)",
            first_start="min(start_timestamp)",
            last_start="max(start_timestamp)",
        )
    )


def compute_street_funnel(hands: DataFrame, actions: DataFrame) -> DataFrame:
    """Count hands, players and folds by game type, table size and street."""
    table_sizes = hands.select(
        "hand_id", "game_type", *named_exprs(seated=f"array_size({_SEATED_PLAYERS})")
    )
    street_counts = (
        actions.where(VALID_STREET)
        .groupBy("hand_id", "phase", "player_id")
        .agg(*named_exprs(folded=any_flag(f"{FOLD} AND player_id IS NOT NULL")))
        .join(deduplicate_hands(table_sizes), "hand_id")
        .groupBy("game_type", "seated", "phase")
        .agg(
            *named_exprs(
                hand_count="count(DISTINCT hand_id)",
                entrants="count(player_id)",
                folders="sum(folded)",
            )
        )
    )
    prev_street_window = """
        PARTITION BY game_type, seated ORDER BY phase RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING"""
    continuation_rate = f"hand_count / sum(hand_count) OVER ({prev_street_window})"
    return street_counts.select("*", *named_exprs(carried_share=continuation_rate))


def compute_flop_texture_stats(hands: DataFrame, actions: DataFrame) -> DataFrame:
    """Compute flop bet rates by high card and number of distinct suits and ranks."""
    flop = [f"get(community_cards, {i})" for i in range(3)]
    ranks, suits = (
        f"array({', '.join(map(extractor, flop))})" for extractor in (rank_of, suit_of)
    )
    textures = hands.where(f"bit_count({card_set('community_cards', 3)}) = 3").select(
        "hand_id",
        *named_exprs(
            high_rank=f"array_max({ranks})",
            suits=f"array_size(array_distinct({suits}))",
            ranks=f"array_size(array_distinct({ranks}))",
        ),
    )
    betting_flags = (
        actions.where(FLOP)
        .groupBy("hand_id")
        .agg(
            *named_exprs(
                was_bet=any_flag(AGGRESSIVE),
                was_raised=any_flag("action_name = 'RAISE'"),
            )
        )
    )
    return (
        deduplicate_hands(textures)
        .join(betting_flags, "hand_id", "left")
        .groupBy(*named_exprs(high_card=rank_letter("high_rank")), "suits", "ranks")
        .agg(
            *named_exprs(
                hand_count="count(*)",
                played="count(was_bet)",
                bet_hands=total("was_bet"),
                raised_hands=total("was_raised"),
                bet_rate=ratio("sum(was_bet)", "count(was_bet)"),
            )
        )
    )
