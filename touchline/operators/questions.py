"""The seven questions of the report job, and the row sets behind them.

The answers have exact row-level semantics, which differ from what their
names suggest:

* "Matches" are appearance rows: repeated rows and both lineup values count,
  and players are identified by exact name only, so namesakes merge.
* A "goal" row is one whose event contains the upper-case letter G anywhere;
  `team_scorers` counts such rows, so `G25' G59'` adds 1.
* `exact_goal_matches` counts G characters: `G5' G6' OG7'` has three.
* The minute key joins every digit of the event: `G3' G45'` is 345.

All matching is exact: case-sensitive, untrimmed, without Unicode
normalization. A null never matches. The token-level versions of these
questions are in `touchline.operators.tokens`.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.events import goal_marks, has_goal, minute_key
from touchline.schema import APPEARANCE_COLUMNS, literal_rows


def _rows(a: DataFrame) -> DataFrame:
    return a.select(*APPEARANCE_COLUMNS)


def line_count(lines: DataFrame) -> DataFrame:
    """One row, `lineCount`: the number of rows (0 for an empty input)."""
    return lines.agg(F.count(F.lit(1)).alias("lineCount"))


LINE_COUNT_SQL = "SELECT count(*) AS lineCount FROM appearance_lines"


def player_match_counts(a: DataFrame, players: Iterable[str] | DataFrame = ("MESSI", "RIVALDO")) -> DataFrame:
    """Rows per named player, 0 for a name with no rows.

    `players` is a list of names, or a DataFrame with a PlayerName column for
    long lists. A list is pushed into the scan as an IN filter, and the
    per-name counts (at most one row per listed name) are broadcast. A
    DataFrame of names is joined instead, and the planner chooses the join
    from its size.
    """
    if isinstance(players, DataFrame):
        wanted = players.select("PlayerName").distinct()
        rows = a.join(wanted.select(F.col("PlayerName").alias("player_name")), "player_name", "left_semi")
        counts = rows.groupBy(F.col("player_name").alias("PlayerName")).agg(F.count(F.lit(1)).alias("MatchCount"))
    else:
        names = list(dict.fromkeys(players))
        wanted = literal_rows(a.sparkSession, "PlayerName", names)
        counts = (
            a.filter(F.col("player_name").isin(names))
            .groupBy(F.col("player_name").alias("PlayerName"))
            .agg(F.count(F.lit(1)).alias("MatchCount"))
        )
    return wanted.join(counts, "PlayerName", "left").select(
        "PlayerName", F.coalesce(F.col("MatchCount"), F.lit(0)).cast("bigint").alias("MatchCount")
    )


PLAYER_MATCH_COUNTS_SQL = """
SELECT n AS PlayerName, count(a.player_name) AS MatchCount
FROM (VALUES ('MESSI'), ('RIVALDO')) v(n) LEFT JOIN appearances a ON a.player_name = v.n
GROUP BY n
"""


def team_match_counts(a: DataFrame, team: str = "TUR") -> DataFrame:
    """Rows per player name within one team (listings, not distinct matches)."""
    return (
        a.filter(F.col("team") == team)
        .groupBy(F.col("player_name").alias("PlayerName"))
        .agg(F.count(F.lit(1)).alias("MatchCount"))
    )


TEAM_MATCH_COUNTS_SQL = """
SELECT player_name AS PlayerName, count(*) AS MatchCount
FROM appearances WHERE team = 'TUR' GROUP BY player_name
"""


def player_goal_events(a: DataFrame, player: str = "MESSI") -> DataFrame:
    """Every event string of one player that contains the goal marker."""
    return a.filter((F.col("player_name") == player) & has_goal("event")).select(
        F.lit(player).alias("PlayerName"), F.col("event").alias("GoalEvent")
    )


PLAYER_GOAL_EVENTS_SQL = """
SELECT 'MESSI' AS PlayerName, event AS GoalEvent
FROM appearances WHERE player_name = 'MESSI' AND contains(event, 'G')
"""


def team_scorers(a: DataFrame, team: str = "BRA") -> DataFrame:
    """Per player of one team, the number of rows whose event contains G (one per row)."""
    return (
        a.filter((F.col("team") == team) & has_goal("event"))
        .groupBy(F.col("player_name").alias("PlayerName"))
        .agg(F.count(F.lit(1)).alias("GoalsScored"))
    )


TEAM_SCORERS_SQL = """
SELECT player_name AS PlayerName, count(*) AS GoalsScored
FROM appearances WHERE team = 'BRA' AND contains(event, 'G') GROUP BY player_name
"""


def exact_goal_matches(a: DataFrame, n: int = 3) -> DataFrame:
    """Rows whose event holds exactly n G characters."""
    return a.filter(goal_marks("event") == n).select(
        F.col("player_name").alias("PlayerName"), F.col("event").alias("Event")
    )


EXACT_GOAL_MATCHES_SQL = """
SELECT player_name AS PlayerName, event || '' AS "Event"
FROM appearances WHERE length(event) - length(replace(event, 'G', '')) = 3
"""

# Order of the earliest-goals questions: minute key, then the other columns,
# ascending in code-point order with nulls first.
_GOAL_ORDER = ("Minute", "PlayerName", "Team", "Event")


def _goal_candidates(a: DataFrame) -> DataFrame:
    return a.filter(has_goal("event")).select(
        minute_key("event").alias("Minute"),
        F.col("player_name").alias("PlayerName"),
        F.col("team").alias("Team"),
        F.col("event").alias("Event"),
    )


def earliest_goals(a: DataFrame, k: int = 10) -> DataFrame:
    """The k goal rows with the smallest minute key, ties broken on the other columns.

    `orderBy(...).limit(k)` plans as a top-k (TakeOrderedAndProject): each
    task keeps its k best rows and only those meet in one place, so no full
    sort or range shuffle of the goal rows happens.
    """
    return _goal_candidates(a).orderBy(*[F.col(c).asc_nulls_first() for c in _GOAL_ORDER]).limit(k)


_MINUTE_KEY_SQL = (
    "coalesce(try_cast(regexp_replace(event, '[^0-9]', '', 'g') AS INTEGER), 2147483647)"
)

EARLIEST_GOALS_SQL = f"""
SELECT {_MINUTE_KEY_SQL} AS "Minute",
       player_name AS PlayerName, team || '' AS Team, event || '' AS "Event"
FROM appearances WHERE contains(event, 'G')
ORDER BY 1 NULLS FIRST, 2 NULLS FIRST, 3 NULLS FIRST, 4 NULLS FIRST LIMIT 10
"""


def goals_by_minute_order(a: DataFrame) -> DataFrame:
    """All goal rows in earliest-goals order: a distributed range-partitioned sort."""
    return _goal_candidates(a).orderBy(*[F.col(c).asc_nulls_first() for c in _GOAL_ORDER])


GOALS_BY_MINUTE_ORDER_SQL = f"""
SELECT {_MINUTE_KEY_SQL} AS "Minute",
       player_name AS PlayerName, team || '' AS Team, event || '' AS "Event"
FROM appearances WHERE contains(event, 'G')
ORDER BY 1 NULLS FIRST, 2 NULLS FIRST, 3 NULLS FIRST, 4 NULLS FIRST
"""


def team_rows(a: DataFrame, team: str = "TUR") -> DataFrame:
    """All rows of one team, unchanged."""
    return _rows(a).filter(F.col("team") == team)


TEAM_ROWS_SQL = "SELECT * FROM appearances WHERE team = 'TUR'"


def player_rows(a: DataFrame, player: str = "MESSI") -> DataFrame:
    """All rows of one player name, namesakes in other teams included."""
    return _rows(a).filter(F.col("player_name") == player)


PLAYER_ROWS_SQL = "SELECT * FROM appearances WHERE player_name = 'MESSI'"


def goal_rows(a: DataFrame) -> DataFrame:
    """All rows whose event contains the goal marker, unchanged."""
    return _rows(a).filter(has_goal("event"))


GOAL_ROWS_SQL = "SELECT * FROM appearances WHERE contains(event, 'G')"


def event_keys(a: DataFrame) -> DataFrame:
    """Every row with its goal flag, goal-marker count and minute key (null for a null event)."""
    return _rows(a).select(
        "*",
        has_goal("event").alias("has_goal"),
        goal_marks("event").alias("goal_marks"),
        minute_key("event").alias("minute_key"),
    )


EVENT_KEYS_SQL = """
SELECT *, contains(event, 'G') AS has_goal,
       CAST(length(event) - length(replace(event, 'G', '')) AS INTEGER) AS goal_marks,
       CASE WHEN event IS NOT NULL THEN
         coalesce(try_cast(regexp_replace(event, '[^0-9]', '', 'g') AS INTEGER), 2147483647) END AS minute_key
FROM appearances
"""


def player_match_lists(a: DataFrame, team: str = "TUR") -> DataFrame:
    """Per player of one team, the match ids of the player's rows, repeats kept.

    Null match ids are left out. The list is sorted so the result is
    deterministic. It holds one element per row of that player in the team;
    the counting questions never build it.
    """
    return (
        a.filter(F.col("team") == team)
        .groupBy(F.col("player_name").alias("PlayerName"))
        .agg(F.array_sort(F.collect_list("match_id")).alias("MatchIds"))
    )


PLAYER_MATCH_LISTS_SQL = """
SELECT player_name AS PlayerName,
       coalesce(list_sort(list(match_id) FILTER (WHERE match_id IS NOT NULL)), []::VARCHAR[]) AS MatchIds
FROM appearances WHERE team = 'TUR' GROUP BY player_name
"""
