"""Analytics jobs that run on the staged tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from handmill.analytics import (
    aggression,
    audits,
    careers,
    games,
    habits,
    money,
    preflop_equity,
    replay,
    showdowns,
    sketches,
)
from handmill.models.player_hands import describe_player_hands
from handmill.sources.inputs import read_actions, read_hands, read_results, read_staged
from handmill.storage.warehouse import MART, Warehouse


def three_bet_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's 3-bet and fold-to-3-bet rates."""
    return aggression.compute_three_bet_stats(read_actions(spark, data_dir))


def continuation_bet_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's flop c-bet and fold-to-c-bet rates."""
    return aggression.compute_continuation_bet_stats(read_actions(spark, data_dir))


def blind_steal_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's blind steal and fold-to-steal rates."""
    hands = read_hands(spark, data_dir)
    actions = read_actions(spark, data_dir)
    return aggression.compute_blind_steal_stats(hands, actions)


def check_raise_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count check-raises, check-calls and check-folds per player and street."""
    return aggression.compute_check_raise_stats(read_actions(spark, data_dir))


def flag_definition_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile style flags between the per-street and per-hand tables."""
    return aggression.compare_flag_definitions(read_actions(spark, data_dir))


def hand_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ledger of chips invested and won per hand and seated player, including forced bets."""
    return money.build_ledger(*read_staged(spark, data_dir)).drop(
        "folded", "hand_ranking", "bb"
    )


def player_winnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's net winnings per game type, with win rate and standard error."""
    return money.summarize_winnings(hand_ledger(spark, data_dir))


def monthly_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten players by net winnings for each month and game type."""
    return money.build_monthly_leaderboard(hand_ledger(spark, data_dir))


def bankroll_swings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's peak balance, maximum drawdown and longest losing streak."""
    return money.compute_bankroll_stats(hand_ledger(spark, data_dir))


def tilt_after_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each player's voluntary play rate just after a big loss with their baseline."""
    return careers.compute_tilt_stats(hand_ledger(spark, data_dir))


def tournament_finishes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each player's completed tournaments, wins and finishing positions."""
    return careers.summarize_tournament_results(read_results(spark, data_dir))


def player_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each monthly cohort of new players."""
    return careers.compute_cohort_retention(read_hands(spark, data_dir))


def side_pots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each hand's chips into main and side pots, with contenders and winners."""
    return money.split_pots(money.build_ledger(*read_staged(spark, data_dir)))


def effective_stacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute opening, closing and effective stacks per hand and player."""
    return money.compute_stack_sizes(read_actions(spark, data_dir))


def pot_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each hand's pot against its bets and payouts."""
    return audits.reconcile_pots(
        read_actions(spark, data_dir), read_results(spark, data_dir)
    )


def betting_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find actions that violate no-limit betting rules."""
    return audits.audit_betting(read_actions(spark, data_dir))


def card_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hands with invalid or duplicate cards."""
    return audits.audit_cards(
        read_hands(spark, data_dir), read_results(spark, data_dir)
    )


def deck_fairness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each card's observed flop frequency with the frequency expected from a fair deal."""
    return audits.audit_flop_distribution(read_hands(spark, data_dir))


def showdown_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the best five cards of each hand shown, and validate the reported rank."""
    return showdowns.evaluate_showdowns(
        read_hands(spark, data_dir), read_results(spark, data_dir)
    )


def all_in_equity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both players' exact equity for heads-up all-ins on the flop or turn."""
    return showdowns.compute_equity(
        read_hands(spark, data_dir), read_results(spark, data_dir)
    )


def preflop_all_in_equity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each contender's exact equity for preflop all-ins."""
    actions = read_actions(spark, data_dir)
    results = read_results(spark, data_dir)
    return preflop_equity.compute_preflop_equity(actions, results)


def hand_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotate each action with the amount to call, remaining players and all-in classification."""
    return replay.replay_hands(
        read_hands(spark, data_dir), read_actions(spark, data_dir)
    )


def all_in_luck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the difference between actual and expected all-in winnings for each player."""
    hands, actions, results = read_staged(spark, data_dir)
    ledger = money.build_ledger(hands, actions, results)
    return showdowns.compute_all_in_luck(
        showdowns.compute_equity(hands, results), ledger, actions
    )


def starting_hand_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize contested showdown results for the 169 starting hands."""
    return showdowns.compute_starting_hand_stats(read_results(spark, data_dir))


def blind_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the observed blind and ante schedules, with table sizes at each level."""
    return games.summarize_blind_levels(read_hands(spark, data_dir))


def street_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hands and players that reach each street."""
    return games.compute_street_funnel(
        read_hands(spark, data_dir), read_actions(spark, data_dir)
    )


def flop_textures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute betting statistics by flop texture."""
    return games.compute_flop_texture_stats(
        read_hands(spark, data_dir), read_actions(spark, data_dir)
    )


def position_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's VPIP, PFR and winnings by table position."""
    staged = read_staged(spark, data_dir)
    return habits.compute_position_stats(
        describe_player_hands(*staged), money.build_ledger(*staged)
    )


def bet_sizing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each player's pot-relative bet sizes and how often each size wins immediately."""
    return habits.compute_bet_size_stats(read_actions(spark, data_dir))


def betting_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each player's five most frequent betting lines for hands in which they acted postflop."""
    return habits.find_top_betting_lines(read_actions(spark, data_dir))


def think_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute think time statistics per player and action type."""
    return habits.compute_think_time_stats(read_actions(spark, data_dir))


def player_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's cumulative and rolling statistics as of the start of every hand."""
    return habits.compute_rolling_player_stats(
        read_hands(spark, data_dir), read_actions(spark, data_dir)
    )


def approx_active_players(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write monthly player sketches and estimate distinct player counts, including totals."""
    table = Warehouse(spark, warehouse_dir).table(MART, "monthly_player_sketches")
    monthly_sketches = table.replace(
        sketches.build_monthly_player_sketches(read_hands(spark, data_dir))
    )
    return sketches.estimate_active_players(monthly_sketches)


def approx_distinct_opponents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct opponents per player."""
    return sketches.estimate_distinct_opponents(read_hands(spark, data_dir))


def approx_pot_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate final pot size quantiles for each game type and blind level."""
    hands = read_hands(spark, data_dir)
    results = read_results(spark, data_dir)
    return sketches.estimate_pot_quantiles(hands, results)


def approx_frequent_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent whole-hand betting sequences (heavy hitters)."""
    return sketches.estimate_frequent_sequences(read_actions(spark, data_dir))
