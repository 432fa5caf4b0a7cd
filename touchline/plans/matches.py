"""Match results over a tables folder, all from the cleaned store."""

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import matches as mt
from touchline.operators import ratings as rt
from touchline.plans.store import clean_appearances


def match_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score per match and team, own goals of the other team included."""
    return mt.match_scores(clean_appearances(spark, tables_dir))


def round_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points and goals per round and team."""
    return mt.round_standings(mt.results(clean_appearances(spark, tables_dir)))


def score_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The score of every match after each of its goals."""
    return mt.score_timeline(clean_appearances(spark, tables_dir))


def team_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every team's record and its rating among all teams."""
    return rt.team_ratings(mt.results(clean_appearances(spark, tables_dir)))
