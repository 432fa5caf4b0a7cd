"""Token-level and all-teams questions, each as a job over a tables folder."""

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import profiles as pr
from touchline.operators import tokens as tk
from touchline.sources.tables import read_appearances


def event_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per event token of every appearance row."""
    return tk.event_tokens_table(read_appearances(spark, tables_dir))


def true_goal_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Goal tokens per team and player."""
    return tk.true_goal_totals(read_appearances(spark, tables_dir))


def goal_minute_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Goal tokens per minute of play."""
    return tk.goal_minute_histogram(read_appearances(spark, tables_dir))


def event_code_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens per team and code."""
    return tk.event_code_counts(read_appearances(spark, tables_dir))


def earliest_true_goals(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k earliest goal tokens."""
    return tk.earliest_true_goals(read_appearances(spark, tables_dir), k)


def match_team_goals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Goal tokens and rows per match and team."""
    return tk.match_team_goals(read_appearances(spark, tables_dir))


def true_hat_tricks(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """Rows with exactly n goal tokens."""
    return tk.true_hat_tricks(read_appearances(spark, tables_dir), n)


def approx_goal_minute_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile goal minute per team."""
    return tk.approx_goal_minute_quantiles(read_appearances(spark, tables_dir))


def all_team_match_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per team and player."""
    return pr.all_team_match_counts(read_appearances(spark, tables_dir))


def all_team_scorers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Goal rows per team and player."""
    return pr.all_team_scorers(read_appearances(spark, tables_dir))


def all_player_match_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per player name."""
    return pr.all_player_match_counts(read_appearances(spark, tables_dir))


def team_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per team value."""
    return pr.team_row_counts(read_appearances(spark, tables_dir))


def goal_count_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per goal-marker count."""
    return pr.goal_count_histogram(read_appearances(spark, tables_dir))


def earliest_goals_per_team(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Each team's k earliest goal rows."""
    return pr.earliest_goals_per_team(read_appearances(spark, tables_dir), k)


def top_scorers(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k names with the most goal rows."""
    return pr.top_scorers(read_appearances(spark, tables_dir), k)


def player_distinct_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct matches and rows per player name."""
    return pr.player_distinct_matches(read_appearances(spark, tables_dir))


def namesake_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names listed for more than one team."""
    return pr.namesake_players(read_appearances(spark, tables_dir))


def name_case_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names differing only in case, surrounding spaces or Unicode form."""
    return pr.name_case_variants(read_appearances(spark, tables_dir))


def approx_distinct_players_per_team(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct player names per team."""
    return pr.approx_distinct_players_per_team(read_appearances(spark, tables_dir))


def card_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yellow, second-yellow and red cards per team and round."""
    return tk.card_totals(read_appearances(spark, tables_dir))


def team_goal_timing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Goals per team and 15-minute interval of play."""
    return tk.team_goal_timing(read_appearances(spark, tables_dir))


def substitution_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Substitutions per match and team."""
    return tk.substitution_summary(read_appearances(spark, tables_dir))


def coach_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matches, teams, rows, goals and cards per coach."""
    return tk.coach_records(read_appearances(spark, tables_dir))


def lineup_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Starters, bench, keepers and captains per match and team."""
    return pr.lineup_checks(read_appearances(spark, tables_dir))


def player_career_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last round, rounds, matches and rows per player and team."""
    return pr.player_career_span(read_appearances(spark, tables_dir))


def penalty_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Penalties scored and missed per team and player."""
    return tk.penalty_conversion(read_appearances(spark, tables_dir))
