"""Results of matches, and how their scores developed.

Everything here takes cleaned appearance rows (`operators.cleaning`), so that a team counts
once however it is spelt. A match is a distinct round_id and match_id. Only matches that list
exactly two teams have a result.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.events import GOAL_CODE, token_added, token_code, token_codes, token_minute, token_strings
from touchline.operators.tokens import PENALTY_CODE

OWN_GOAL_CODE = "OG"
MATCH = ("round_id", "match_id")
# Points for a win and for a draw.
WIN_POINTS = 3
DRAW_POINTS = 1

# Cleaned appearance rows, in DuckDB.
CLEAN_ROWS_SQL = r"""
clean AS (
  SELECT DISTINCT nfc_normalize(trim(round_id)) AS round_id, trim(match_id) AS match_id,
         upper(nfc_normalize(trim(team))) AS team, nfc_normalize(trim(coach)) AS coach, trim(lineup) AS lineup,
         trim(shirt_number) AS shirt_number, upper(nfc_normalize(trim(player_name))) AS player_name,
         trim(position) AS position, trim(event) AS event
  FROM appearances
  WHERE regexp_full_match(trim(match_id), '[0-9]+') AND trim(team) <> '' AND regexp_matches(player_name, '\p{L}')
)"""


def _goal_codes(event="event") -> Column:
    """The codes of an event that may hold goals of either team; null for others, which need no search for tokens."""
    e = F.col(event)
    return F.when(e.contains(GOAL_CODE) | e.contains(PENALTY_CODE), token_codes(e))


def _number_of(codes: str | Column, *wanted: str) -> Column:
    return F.coalesce(F.array_size(F.filter(codes, lambda c: c.isin(*wanted))), F.lit(0))


def goals_of_row(event="event") -> Column:
    """Goals of a row for its own team: G and P tokens."""
    return _number_of(_goal_codes(event), GOAL_CODE, PENALTY_CODE)


def match_scores(clean: DataFrame) -> DataFrame:
    """Score per match and team: its goals (G and P) plus the own goals (OG) of the other teams.

    An event is searched for tokens once, in its own projection.
    """
    rows = clean.select(F.col("round_id").alias("RoundId"), F.col("match_id").alias("MatchId"), F.col("team").alias("Team"), _goal_codes().alias("codes"))
    per_team = rows.groupBy("RoundId", "MatchId", "Team").agg(
        F.sum(_number_of("codes", GOAL_CODE, PENALTY_CODE)).alias("Goals"), F.sum(_number_of("codes", OWN_GOAL_CODE)).alias("OwnGoals")
    )
    own_goals = F.sum("OwnGoals").over(Window.partitionBy("RoundId", "MatchId"))
    return per_team.withColumn("Score", F.col("Goals") + own_goals - F.col("OwnGoals"))


_SCORES_SQL = (
    "WITH"
    + CLEAN_ROWS_SQL
    + r""", codes AS (
  SELECT *, regexp_extract_all(event, '([A-Z]+)([0-9]+)(?:\+([0-9]+))?', 1) AS codes FROM clean
), per_team AS (
  SELECT round_id, match_id, team,
         CAST(coalesce(sum(len(list_filter(codes, lambda c: c IN ('G', 'P')))), 0) AS BIGINT) AS g,
         CAST(coalesce(sum(len(list_filter(codes, lambda c: c = 'OG'))), 0) AS BIGINT) AS og
  FROM codes GROUP BY ALL
), scores AS (
  SELECT *, CAST(g + sum(og) OVER (PARTITION BY round_id, match_id) - og AS BIGINT) AS score,
         count(*) OVER (PARTITION BY round_id, match_id) AS teams
  FROM per_team
)"""
)

MATCH_SCORES_SQL = _SCORES_SQL + "\nSELECT round_id AS RoundId, match_id AS MatchId, team AS Team, g AS Goals, og AS OwnGoals, score AS Score FROM scores"


def results(clean: DataFrame) -> DataFrame:
    """Each match with two teams, once from the side of either: RoundId, MatchId, Team, Opponent, GoalsFor, GoalsAgainst.

    The two teams are the least and the greatest of the match, so a match is one row of an
    aggregate that starts in every task.
    """
    team = F.struct("Team", "Goals", "OwnGoals")
    per_team = match_scores(clean).drop("Score")
    match = per_team.groupBy("RoundId", "MatchId").agg(F.count("*").alias("teams"), F.min(team).alias("a"), F.max(team).alias("b"))

    def side(own: str, other: str) -> Column:
        goals = [F.col(f"{x}.Goals") + F.col(f"{y}.OwnGoals") for x, y in ((own, other), (other, own))]
        return F.struct(F.col(f"{own}.Team").alias("Team"), F.col(f"{other}.Team").alias("Opponent"), goals[0].alias("GoalsFor"), goals[1].alias("GoalsAgainst"))

    return match.where("teams = 2").select("RoundId", "MatchId", F.inline(F.array(side("a", "b"), side("b", "a"))))


def round_standings(sides: DataFrame) -> DataFrame:
    """Points, matches and goals per round and team, from `results`."""
    points = F.when(F.col("GoalsFor") > F.col("GoalsAgainst"), WIN_POINTS).when(F.col("GoalsFor") == F.col("GoalsAgainst"), DRAW_POINTS).otherwise(0)
    return sides.groupBy("RoundId", "Team").agg(
        F.count("*").alias("Played"), F.sum(points).alias("Points"), F.sum("GoalsFor").alias("GoalsFor"), F.sum("GoalsAgainst").alias("GoalsAgainst")
    )


ROUND_STANDINGS_SQL = (
    _SCORES_SQL
    + """, sides AS (
  SELECT a.round_id, a.team, a.score AS f, b.score AS g
  FROM scores a JOIN scores b ON a.round_id = b.round_id AND a.match_id = b.match_id AND a.team <> b.team WHERE a.teams = 2
)
SELECT round_id AS RoundId, team AS Team, count(*) AS Played,
       CAST(sum(CASE WHEN f > g THEN 3 WHEN f = g THEN 1 ELSE 0 END) AS BIGINT) AS Points,
       CAST(sum(f) AS BIGINT) AS GoalsFor, CAST(sum(g) AS BIGINT) AS GoalsAgainst
FROM sides GROUP BY ALL"""
)


def goals(clean: DataFrame) -> DataFrame:
    """The goals of each match with two teams, added up by moment and team: RoundId, MatchId, Minute, Added, Team, Scored.

    An own goal counts for the opponent. Rows are reduced to moments before they meet the teams.
    """
    tokens = clean.select(*MATCH, "team", F.explode(token_strings("event")).alias("token"))
    scored = F.count_if(F.col("code") != OWN_GOAL_CODE)
    moments = (
        tokens.select(*MATCH, "team", token_code().alias("code"), token_minute().alias("Minute"), token_added().alias("Added"))
        .where(F.col("code").isin(GOAL_CODE, PENALTY_CODE, OWN_GOAL_CODE))
        .groupBy(F.col("round_id").alias("RoundId"), F.col("match_id").alias("MatchId"), F.col("team").alias("Team"), "Minute", "Added")
        .agg(scored.alias("own"), (F.count("*") - scored).alias("given"))
    )
    teams = results(clean).select("RoundId", "MatchId", "Team", "Opponent")
    credited = F.array(F.struct(F.col("Team"), F.col("own").alias("Scored")), F.struct(F.col("Opponent").alias("Team"), F.col("given").alias("Scored")))
    sides = moments.join(teams, ["RoundId", "MatchId", "Team"]).select("RoundId", "MatchId", "Minute", "Added", F.inline(credited))
    return sides.where("Scored > 0").groupBy("RoundId", "MatchId", "Minute", "Added", "Team").agg(F.sum("Scored").alias("Scored"))


def score_timeline(clean: DataFrame) -> DataFrame:
    """The score after every moment with a goal, from the side of each team that scored then.

    Moments follow each other by minute, unknown ones last, and by added time. The running
    totals go over the few moments of one match.
    """
    match = Window.partitionBy("RoundId", "MatchId").orderBy(F.asc_nulls_last("Minute"), F.asc_nulls_first("Added"))
    own = Window.partitionBy("RoundId", "MatchId", "Team").orderBy(F.asc_nulls_last("Minute"), F.asc_nulls_first("Added"))
    so_far = Window.unboundedPreceding, Window.currentRow
    totals = goals(clean).withColumn("GoalsFor", F.sum("Scored").over(own.rangeBetween(*so_far)))
    totals = totals.withColumn("GoalsAgainst", F.sum("Scored").over(match.rangeBetween(*so_far)) - F.col("GoalsFor"))
    return totals.select("RoundId", "MatchId", "Minute", "Added", "Team", "Scored", "GoalsFor", "GoalsAgainst")


SCORE_TIMELINE_SQL = (
    _SCORES_SQL
    + r""", tokens AS (
  SELECT round_id, match_id, team, unnest(regexp_extract_all(event, '[A-Z]+[0-9]+(?:\+[0-9]+)?')) AS t FROM clean
), parsed AS (
  SELECT round_id, match_id, team, regexp_extract(t, '^[A-Z]+') AS code,
         TRY_CAST(CASE WHEN length(regexp_extract(t, '^[A-Z]+([0-9]+)', 1)) <= 18 THEN regexp_extract(t, '^[A-Z]+([0-9]+)', 1) END AS BIGINT) AS minute,
         TRY_CAST(nullif(regexp_extract(t, '\+([0-9]+)$', 1), '') AS INTEGER) AS added
  FROM tokens
), goals AS (
  SELECT p.round_id, p.match_id, minute, added, s.team, count(*) AS scored
  FROM parsed p JOIN scores s ON p.round_id = s.round_id AND p.match_id = s.match_id AND s.teams = 2 AND (p.team = s.team) = (p.code <> 'OG')
  WHERE code IN ('G', 'P', 'OG') GROUP BY ALL
)
SELECT a.round_id AS RoundId, a.match_id AS MatchId, a.minute AS Minute, a.added AS Added, a.team AS Team, a.scored AS Scored,
       CAST(sum(b.scored) FILTER (b.team = a.team) AS BIGINT) AS GoalsFor,
       CAST(coalesce(sum(b.scored) FILTER (b.team <> a.team), 0) AS BIGINT) AS GoalsAgainst
FROM goals a JOIN goals b ON a.round_id = b.round_id AND a.match_id = b.match_id
 AND (coalesce(b.minute, 9e18), coalesce(b.added, -1)) <= (coalesce(a.minute, 9e18), coalesce(a.added, -1))
GROUP BY ALL"""
)
