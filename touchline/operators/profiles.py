"""The per-team questions over all teams at once, and profiles of the store.

These are the grouped forms of the report questions (every team, every
player), plus views that expose what exact-name matching hides: skew per team,
namesakes across teams, spellings of one name, repeated listings of a match.
All aggregations are partial-then-final hash aggregates, so a team or player
holding a large share of the rows is pre-aggregated in every task before the
shuffle and never gathered as raw rows in one place.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.events import goal_marks, has_goal, minute_key
from touchline.functions.names import fold_name




def all_team_match_counts(a: DataFrame) -> DataFrame:
    """Rows per (team, player_name), nulls forming their own values."""
    return a.groupBy(F.col("team").alias("Team"), F.col("player_name").alias("PlayerName")).agg(
        F.count(F.lit(1)).alias("MatchCount")
    )


ALL_TEAM_MATCH_COUNTS_SQL = """
SELECT team || '' AS Team, player_name AS PlayerName, count(*) AS MatchCount
FROM appearances GROUP BY team, player_name
"""


def all_team_scorers(a: DataFrame) -> DataFrame:
    """Goal rows per (team, player_name); pairs without goal rows are absent."""
    return (
        a.filter(has_goal("event"))
        .groupBy(F.col("team").alias("Team"), F.col("player_name").alias("PlayerName"))
        .agg(F.count(F.lit(1)).alias("GoalsScored"))
    )


ALL_TEAM_SCORERS_SQL = """
SELECT team || '' AS Team, player_name AS PlayerName, count(*) AS GoalsScored
FROM appearances WHERE contains(event, 'G') GROUP BY team, player_name
"""


def all_player_match_counts(a: DataFrame) -> DataFrame:
    """Rows per player name over all teams, namesakes merged."""
    return a.groupBy(F.col("player_name").alias("PlayerName")).agg(F.count(F.lit(1)).alias("MatchCount"))


ALL_PLAYER_MATCH_COUNTS_SQL = """
SELECT player_name AS PlayerName, count(*) AS MatchCount FROM appearances GROUP BY player_name
"""


def team_row_counts(a: DataFrame) -> DataFrame:
    """Rows per team value: the skew of the store."""
    return a.groupBy(F.col("team").alias("Team")).agg(F.count(F.lit(1)).alias("Rows"))


TEAM_ROW_COUNTS_SQL = 'SELECT team || \'\' AS Team, count(*) AS "Rows" FROM appearances GROUP BY team'


def goal_count_histogram(a: DataFrame) -> DataFrame:
    """Rows per number of goal markers in the event; null events left out."""
    return (
        a.filter(F.col("event").isNotNull())
        .groupBy(goal_marks("event").alias("marks"))
        .agg(F.count(F.lit(1)).alias("Rows"))
    )


GOAL_COUNT_HISTOGRAM_SQL = """
SELECT CAST(length(event) - length(replace(event, 'G', '')) AS INTEGER) AS marks, count(*) AS "Rows"
FROM appearances WHERE event IS NOT NULL GROUP BY 1
"""


def earliest_goals_per_team(a: DataFrame, k: int = 10) -> DataFrame:
    """For every non-null team, its k goal rows with the smallest minute key, ranked.

    A `row_number() <= k` filter over a team window plans as a window group
    limit: every task first keeps at most k rows per team, so a team holding
    a large share of the rows sends only k rows per task through the shuffle.
    """
    order = Window.partitionBy("Team").orderBy(
        F.col("Minute").asc_nulls_first(), F.col("PlayerName").asc_nulls_first(), F.col("Event").asc_nulls_first()
    )
    return (
        a.filter(F.col("team").isNotNull() & has_goal("event"))
        .select(
            F.col("team").alias("Team"),
            minute_key("event").alias("Minute"),
            F.col("player_name").alias("PlayerName"),
            F.col("event").alias("Event"),
        )
        .withColumn("Rank", F.row_number().over(order))
        .filter(F.col("Rank") <= k)
        .select("Team", "Rank", "Minute", "PlayerName", "Event")
    )


EARLIEST_GOALS_PER_TEAM_SQL = """
SELECT * FROM (
  SELECT team || '' AS Team,
         CAST(row_number() OVER (PARTITION BY team ORDER BY mk NULLS FIRST, player_name NULLS FIRST,
                                 event NULLS FIRST) AS INTEGER) AS "Rank",
         mk AS "Minute", player_name AS PlayerName, event || '' AS "Event"
  FROM (SELECT *, coalesce(try_cast(regexp_replace(event, '[^0-9]', '', 'g') AS INTEGER), 2147483647) AS mk
        FROM appearances WHERE team IS NOT NULL AND contains(event, 'G'))
) WHERE "Rank" <= 10
"""


def top_scorers(a: DataFrame, k: int = 10) -> DataFrame:
    """The k names with the most goal rows, ties by name, ranked 1..k.

    Aggregate, then a top-k: only k rows reach the final ranking window.
    """
    totals = (
        a.filter(F.col("player_name").isNotNull() & has_goal("event"))
        .groupBy(F.col("player_name").alias("PlayerName"))
        .agg(F.count(F.lit(1)).alias("GoalsScored"))
    )
    order = [F.col("GoalsScored").desc(), F.col("PlayerName").asc()]
    best = totals.orderBy(*order).limit(k)
    return best.select(F.row_number().over(Window.orderBy(*order)).alias("Rank"), "PlayerName", "GoalsScored")


TOP_SCORERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY GoalsScored DESC, PlayerName) AS INTEGER) AS "Rank", PlayerName, GoalsScored
FROM (SELECT player_name AS PlayerName, count(*) AS GoalsScored FROM appearances
      WHERE player_name IS NOT NULL AND contains(event, 'G') GROUP BY player_name)
ORDER BY GoalsScored DESC, PlayerName LIMIT 10
"""


def player_distinct_matches(a: DataFrame) -> DataFrame:
    """Per player name, distinct non-null match ids next to the row count."""
    return a.groupBy(F.col("player_name").alias("PlayerName")).agg(
        F.count_distinct("match_id").alias("Matches"), F.count(F.lit(1)).alias("Rows")
    )


PLAYER_DISTINCT_MATCHES_SQL = """
SELECT player_name AS PlayerName, count(DISTINCT match_id) AS Matches, count(*) AS "Rows"
FROM appearances GROUP BY player_name
"""


def namesake_players(a: DataFrame) -> DataFrame:
    """Names listed for two or more distinct non-null teams."""
    return (
        a.filter(F.col("player_name").isNotNull())
        .groupBy(F.col("player_name").alias("PlayerName"))
        .agg(F.count_distinct("team").alias("Teams"), F.count(F.lit(1)).alias("Rows"))
        .filter(F.col("Teams") >= 2)
    )


NAMESAKE_PLAYERS_SQL = """
SELECT * FROM (
  SELECT player_name AS PlayerName, count(DISTINCT team) AS Teams, count(*) AS "Rows"
  FROM appearances WHERE player_name IS NOT NULL GROUP BY player_name
) WHERE Teams >= 2
"""


def name_case_variants(a: DataFrame) -> DataFrame:
    """Folded names with two or more raw spellings, with spelling and row counts.

    The store is first reduced to one row per raw spelling; the Python fold
    then runs once per spelling, not once per row.
    """
    spellings = (
        a.filter(F.col("player_name").isNotNull())
        .groupBy("player_name")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        spellings.select(fold_name("player_name").alias("Folded"), "n")
        .groupBy("Folded")
        .agg(F.count(F.lit(1)).alias("Spellings"), F.sum("n").cast("bigint").alias("Rows"))
        .filter(F.col("Spellings") >= 2)
    )


def approx_distinct_players_per_team(a: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per team value, an estimate of distinct non-null names and the exact row count.

    HyperLogLog++ sketches merge across tasks, so the state per team is a few
    kilobytes however many rows the team holds.
    """
    return a.groupBy(F.col("team").alias("Team")).agg(
        F.approx_count_distinct("player_name", rsd).cast("double").alias("Players"),
        F.count(F.lit(1)).alias("Rows"),
    )


# A regular team listing for one match: eleven starters and one captain.
STARTERS_PER_TEAM = 11
CAPTAINS_PER_TEAM = 1


def lineup_checks(a: DataFrame) -> DataFrame:
    """Per (match_id, team): starters, bench, goalkeepers, captains, rows and a regularity flag.

    Starters have lineup `S` and bench players `N`; goalkeepers have position
    `GK` and captains `C`. Regular is true when the listing has exactly eleven
    starters and one captain. Values compare exactly; repeated rows count
    again, so a repeated listing shows up as irregular.
    """
    return (
        a.groupBy(F.col("match_id").alias("MatchId"), F.col("team").alias("Team"))
        .agg(
            F.count_if(F.col("lineup") == "S").alias("Starters"),
            F.count_if(F.col("lineup") == "N").alias("Bench"),
            F.count_if(F.col("position") == "GK").alias("Keepers"),
            F.count_if(F.col("position") == "C").alias("Captains"),
            F.count(F.lit(1)).alias("Rows"),
        )
        .withColumn(
            "Regular",
            (F.col("Starters") == STARTERS_PER_TEAM) & (F.col("Captains") == CAPTAINS_PER_TEAM),
        )
    )


LINEUP_CHECKS_SQL = """
SELECT *, (Starters = 11 AND Captains = 1) AS Regular FROM (
  SELECT match_id AS MatchId, team || '' AS Team,
         count(*) FILTER (WHERE lineup = 'S') AS Starters,
         count(*) FILTER (WHERE lineup = 'N') AS Bench,
         count(*) FILTER (WHERE position = 'GK') AS Keepers,
         count(*) FILTER (WHERE position = 'C') AS Captains,
         count(*) AS "Rows"
  FROM appearances GROUP BY match_id, team
)
"""


def player_career_span(a: DataFrame) -> DataFrame:
    """Per non-null (player_name, team): first and last round, distinct rounds and matches, rows.

    Rounds are read as numbers; a round_id that is not a number (a header row)
    is left out of FirstRound and LastRound but its row still counts. A long
    span with few rounds points at namesakes rather than one long career.
    """
    round_number = F.col("round_id").try_cast("bigint")
    return (
        a.filter(F.col("player_name").isNotNull())
        .groupBy(F.col("player_name").alias("PlayerName"), F.col("team").alias("Team"))
        .agg(
            F.min(round_number).alias("FirstRound"),
            F.max(round_number).alias("LastRound"),
            F.count_distinct("round_id").alias("Rounds"),
            F.count_distinct("match_id").alias("Matches"),
            F.count(F.lit(1)).alias("Rows"),
        )
    )


PLAYER_CAREER_SPAN_SQL = """
SELECT player_name AS PlayerName, team || '' AS Team,
       min(try_cast(round_id AS BIGINT)) AS FirstRound, max(try_cast(round_id AS BIGINT)) AS LastRound,
       count(DISTINCT round_id) AS Rounds, count(DISTINCT match_id) AS Matches, count(*) AS "Rows"
FROM appearances WHERE player_name IS NOT NULL GROUP BY player_name, team
"""
