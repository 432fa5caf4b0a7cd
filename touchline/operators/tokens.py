"""Token-level event statistics: the true event list behind the row-level questions.

A token is a code (a run of upper-case ASCII letters) followed by a minute
(a digit run) and optional added time (`+` and a digit run), read left to
right without overlap: `I75' G88'` holds I 75 and G 88, `G90+2'` holds G 90
with 2 added. A goal is a token whose code is exactly G; own goals (OG) and
penalties (P) are other codes.

Counting questions never explode rows: they count goal tokens per row with a
higher-order filter and then aggregate, so the shuffle carries one partial
aggregate per group and task. The questions that need each token's minute
explode the token strings found by one regex pass and read code, minute and
added time with plain string functions, before any shuffle.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.events import (
    GOAL_CODE,
    TOKEN_PATTERN,
    goal_token_count,
    token_added,
    token_code,
    token_minute,
    token_strings,
)

_ID_COLUMNS = ("round_id", "match_id", "team", "player_name", "event")


def _exploded(a: DataFrame, *keep: str) -> DataFrame:
    """One row per token: the `keep` columns, pos (from 1), code, minute, added."""
    return a.select(*keep, F.posexplode(token_strings("event")).alias("pos0", "token")).select(
        *keep,
        (F.col("pos0") + 1).alias("pos"),
        token_code("token").alias("code"),
        token_minute("token").alias("minute"),
        token_added("token").alias("added"),
    )


def event_tokens_table(a: DataFrame) -> DataFrame:
    """One row per token: the row's ids and event, then pos (from 1), code, minute, added."""
    return _exploded(a, *_ID_COLUMNS)


def _goal_tokens(a: DataFrame, *keep: str) -> DataFrame:
    """One row per goal token with a minute: the `keep` columns, pos, minute, added."""
    return (
        _exploded(a, *keep)
        .filter((F.col("code") == GOAL_CODE) & F.col("minute").isNotNull())
        .select(*keep, "pos", "minute", "added")
    )


def true_goal_totals(a: DataFrame) -> DataFrame:
    """Goal tokens per (team, player_name); pairs without goals are absent."""
    return (
        a.select("team", "player_name", goal_token_count("event").alias("g"))
        .filter(F.col("g") > 0)
        .groupBy(F.col("team").alias("Team"), F.col("player_name").alias("PlayerName"))
        .agg(F.sum("g").cast("bigint").alias("Goals"))
    )


def goal_minute_histogram(a: DataFrame) -> DataFrame:
    """Goal tokens per minute of play, added time ignored."""
    return _goal_tokens(a).groupBy("minute").agg(F.count(F.lit(1)).alias("Goals"))


def event_code_counts(a: DataFrame) -> DataFrame:
    """Tokens per (team, code). Only the codes are extracted and exploded."""
    codes = F.regexp_extract_all(F.col("event"), F.lit(TOKEN_PATTERN), 1)
    return (
        a.select(F.col("team").alias("Team"), F.explode(codes).alias("Code"))
        .groupBy("Team", "Code")
        .agg(F.count(F.lit(1)).alias("Tokens"))
    )


def earliest_true_goals(a: DataFrame, k: int = 10) -> DataFrame:
    """The k goal tokens with the earliest minute, then added time (none first).

    Ties go to PlayerName, Team, Event and the token position. A top-k plan:
    each task keeps its k best tokens.
    """
    tokens = _goal_tokens(a, "player_name", "team", "event")
    return (
        tokens.orderBy(
            F.col("minute").asc_nulls_first(),
            F.col("added").asc_nulls_first(),
            F.col("player_name").asc_nulls_first(),
            F.col("team").asc_nulls_first(),
            F.col("event").asc_nulls_first(),
            F.col("pos").asc_nulls_first(),
        )
        .limit(k)
        .select(
            F.col("minute").alias("Minute"),
            F.col("added").alias("Added"),
            F.col("player_name").alias("PlayerName"),
            F.col("team").alias("Team"),
            F.col("event").alias("Event"),
        )
    )


def match_team_goals(a: DataFrame) -> DataFrame:
    """Goal tokens and rows per (match_id, team); 0 goals when the pair has none."""
    return a.groupBy(F.col("match_id").alias("MatchId"), F.col("team").alias("Team")).agg(
        F.coalesce(F.sum(goal_token_count("event")), F.lit(0)).cast("bigint").alias("Goals"),
        F.count(F.lit(1)).alias("Rows"),
    )


def true_hat_tricks(a: DataFrame, n: int = 3) -> DataFrame:
    """Rows whose event holds exactly n goal tokens."""
    return a.filter(goal_token_count("event") == n).select(
        F.col("player_name").alias("PlayerName"), F.col("team").alias("Team"), F.col("event").alias("Event")
    )


def approx_goal_minute_quantiles(a: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per team, the exact goal-token count and approximate median and 90th percentile minute.

    `percentile_approx` merges bounded quantile summaries, so a team holding a
    large share of the rows is summarised partially in every task; its rank
    error is at most 1/accuracy of the team's goals.
    """
    quantiles = F.percentile_approx("minute", [0.5, 0.9], accuracy)
    return (
        _goal_tokens(a, "team")
        .filter(F.col("team").isNotNull())
        .groupBy(F.col("team").alias("Team"))
        .agg(F.count(F.lit(1)).alias("Goals"), quantiles.alias("q"))
        .select("Team", "Goals", F.col("q")[0].alias("P50"), F.col("q")[1].alias("P90"))
    )


# DuckDB restatement of the tokenizer: one row per token with its position.
_TOKENS_SQL = r"""
WITH split AS (
  SELECT round_id, match_id, team, player_name, event,
         regexp_extract_all(event, '([A-Z]+)([0-9]+)(?:\+([0-9]+))?', 1) AS codes,
         regexp_extract_all(event, '([A-Z]+)([0-9]+)(?:\+([0-9]+))?', 2) AS mins,
         regexp_extract_all(event, '([A-Z]+)([0-9]+)(?:\+([0-9]+))?', 3) AS adds
  FROM appearances
), numbered AS (
  SELECT *, unnest(generate_series(1, len(codes))) AS i FROM split
), tokens AS (
  SELECT round_id, match_id, team, player_name, event,
         CAST(i AS INTEGER) AS pos, codes[i] AS code,
         CASE WHEN length(mins[i]) <= 18 THEN CAST(mins[i] AS BIGINT) END AS minute,
         TRY_CAST(NULLIF(adds[i], '') AS INTEGER) AS added
  FROM numbered
)
"""

EVENT_TOKENS_SQL = _TOKENS_SQL + "SELECT * FROM tokens"

TRUE_GOAL_TOTALS_SQL = (
    _TOKENS_SQL
    + """
SELECT team || '' AS Team, player_name AS PlayerName, count(*) AS Goals
FROM tokens WHERE code = 'G' GROUP BY team, player_name
"""
)

GOAL_MINUTE_HISTOGRAM_SQL = (
    _TOKENS_SQL
    + """
SELECT minute, count(*) AS Goals FROM tokens
WHERE code = 'G' AND minute IS NOT NULL GROUP BY minute
"""
)

EVENT_CODE_COUNTS_SQL = (
    _TOKENS_SQL
    + """
SELECT team || '' AS Team, code || '' AS Code, count(*) AS Tokens FROM tokens GROUP BY team, code
"""
)

EARLIEST_TRUE_GOALS_SQL = (
    _TOKENS_SQL
    + """
SELECT minute + 0 AS "Minute", added + 0 AS Added, player_name AS PlayerName,
       team || '' AS Team, event || '' AS "Event"
FROM tokens WHERE code = 'G' AND minute IS NOT NULL
ORDER BY minute NULLS FIRST, added NULLS FIRST, player_name NULLS FIRST, team NULLS FIRST,
         event NULLS FIRST, pos
LIMIT 10
"""
)

MATCH_TEAM_GOALS_SQL = r"""
SELECT match_id AS MatchId, team || '' AS Team,
       CAST(coalesce(sum(len(list_filter(
           regexp_extract_all(event, '([A-Z]+)([0-9]+)(?:\+([0-9]+))?', 1),
           lambda c: c = 'G'))), 0) AS BIGINT) AS Goals,
       count(*) AS "Rows"
FROM appearances GROUP BY match_id, team
"""

TRUE_HAT_TRICKS_SQL = r"""
SELECT player_name AS PlayerName, team || '' AS Team, event || '' AS "Event"
FROM appearances
WHERE len(list_filter(regexp_extract_all(event, '([A-Z]+)([0-9]+)(?:\+([0-9]+))?', 1), lambda c: c = 'G')) = 3
"""




# Card codes: yellow, second yellow, red.
CARD_CODES = ("Y", "RSY", "R")


def card_totals(a: DataFrame) -> DataFrame:
    """Yellow, second-yellow and red cards per (team, round_id), counted from tokens.

    Cards are counted per row with higher-order filters and then summed, so
    rows are not exploded. Pairs without a card are absent.
    """
    codes = F.regexp_extract_all(F.col("event"), F.lit(TOKEN_PATTERN), 1)

    def count_of(code: str):
        return F.size(F.filter(codes, lambda c: c == code))

    counts = [count_of(code) for code in CARD_CODES]
    per_row = a.filter(F.col("event").isNotNull()).select(
        "team", "round_id", *[c.alias(n) for c, n in zip(counts, ("y", "rsy", "r"))]
    )
    return (
        per_row.filter((F.col("y") + F.col("rsy") + F.col("r")) > 0)
        .groupBy(F.col("team").alias("Team"), F.col("round_id").alias("RoundId"))
        .agg(
            F.sum("y").cast("bigint").alias("Yellow"),
            F.sum("rsy").cast("bigint").alias("SecondYellow"),
            F.sum("r").cast("bigint").alias("Red"),
        )
    )


CARD_TOTALS_SQL = (
    _TOKENS_SQL
    + """
SELECT team || '' AS Team, round_id AS RoundId,
       count(*) FILTER (WHERE code = 'Y') AS Yellow,
       count(*) FILTER (WHERE code = 'RSY') AS SecondYellow,
       count(*) FILTER (WHERE code = 'R') AS Red
FROM tokens WHERE code IN ('Y', 'RSY', 'R') GROUP BY team, round_id
"""
)


# Width of a timing interval in minutes, and the last regular minute of play:
# goals after it (extra time) share one interval.
TIMING_STEP = 15
REGULAR_MINUTES = 90


def team_goal_timing(a: DataFrame) -> DataFrame:
    """Goal tokens per non-null team and 15-minute interval of play.

    Interval 1 holds minutes up to 15, interval 2 minutes 16 to 30, and so on
    to interval 6 (76 to 90); every later minute (extra time) is interval 7.
    Added time counts with the minute it is added to, so 45+2 is in interval
    3. Share is the interval's part of the team's goals.
    """
    interval = F.least(
        F.greatest(F.ceil(F.col("minute") / TIMING_STEP), F.lit(1)), F.lit(REGULAR_MINUTES // TIMING_STEP + 1)
    ).cast("int")
    per_interval = (
        _goal_tokens(a, "team")
        .filter(F.col("team").isNotNull())
        .groupBy(F.col("team").alias("Team"), interval.alias("Interval"))
        .agg(F.count(F.lit(1)).alias("Goals"))
    )
    team_total = F.sum("Goals").over(Window.partitionBy("Team"))
    return per_interval.withColumn("Share", F.col("Goals") / team_total)


TEAM_GOAL_TIMING_SQL = (
    _TOKENS_SQL
    + """
, per AS (
  SELECT team AS t, CAST(least(greatest(ceil(minute / 15), 1), 7) AS INTEGER) AS iv, count(*) AS g
  FROM tokens WHERE code = 'G' AND minute IS NOT NULL AND team IS NOT NULL GROUP BY 1, 2
)
SELECT t || '' AS Team, iv AS "Interval", g AS Goals, g / sum(g) OVER (PARTITION BY t) AS Share FROM per
"""
)


# Substitution codes: player brought in, player taken off.
SUB_IN_CODE = "I"
SUB_OUT_CODE = "O"


def substitution_summary(a: DataFrame) -> DataFrame:
    """Substitutions per (match_id, team): players in, players out, first and last minute.

    Built from the I and O tokens of the rows; pairs without a substitution
    are absent. Minutes are the tokens' minutes, added time ignored.
    """
    subs = _exploded(a, "match_id", "team").filter(F.col("code").isin(SUB_IN_CODE, SUB_OUT_CODE))
    return subs.groupBy(F.col("match_id").alias("MatchId"), F.col("team").alias("Team")).agg(
        F.count_if(F.col("code") == SUB_IN_CODE).alias("SubsIn"),
        F.count_if(F.col("code") == SUB_OUT_CODE).alias("SubsOut"),
        F.min("minute").alias("FirstMinute"),
        F.max("minute").alias("LastMinute"),
    )


SUBSTITUTION_SUMMARY_SQL = (
    _TOKENS_SQL
    + """
SELECT match_id AS MatchId, team || '' AS Team,
       count(*) FILTER (WHERE code = 'I') AS SubsIn,
       count(*) FILTER (WHERE code = 'O') AS SubsOut,
       min(minute) AS FirstMinute, max(minute) AS LastMinute
FROM tokens WHERE code IN ('I', 'O') GROUP BY match_id, team
"""
)


def coach_records(a: DataFrame) -> DataFrame:
    """Per coach value: distinct matches and teams, rows, goal tokens and cards.

    Coaches compare exactly, as listed on the rows; a null coach forms its own
    row. Matches and Teams count distinct non-null values. Goals counts goal
    tokens and Cards the yellow, second-yellow and red tokens of the coach's
    rows, counted per row before the aggregation.
    """
    codes = F.regexp_extract_all(F.col("event"), F.lit(TOKEN_PATTERN), 1)
    goals = F.size(F.filter(codes, lambda c: c == GOAL_CODE))
    cards = F.size(F.filter(codes, lambda c: c.isin(*CARD_CODES)))
    per_row = a.select(
        "coach",
        "match_id",
        "team",
        F.when(F.col("event").isNotNull(), goals).alias("g"),
        F.when(F.col("event").isNotNull(), cards).alias("c"),
    )
    # One row per coach, match and team first: the distinct counts then copy few rows.
    per_match = per_row.groupBy("coach", "match_id", "team").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("g").alias("g"), F.sum("c").alias("c")
    )
    return per_match.groupBy(F.col("coach").alias("Coach")).agg(
        F.count_distinct("match_id").alias("Matches"),
        F.count_distinct("team").alias("Teams"),
        F.sum("rows").alias("Rows"),
        F.coalesce(F.sum("g"), F.lit(0)).cast("bigint").alias("Goals"),
        F.coalesce(F.sum("c"), F.lit(0)).cast("bigint").alias("Cards"),
    )


COACH_RECORDS_SQL = r"""
SELECT coach AS Coach, count(DISTINCT match_id) AS Matches, count(DISTINCT team) AS Teams, count(*) AS "Rows",
       CAST(coalesce(sum(len(list_filter(regexp_extract_all(event, '([A-Z]+)([0-9]+)(?:\+([0-9]+))?', 1),
                                         lambda c: c = 'G'))), 0) AS BIGINT) AS Goals,
       CAST(coalesce(sum(len(list_filter(regexp_extract_all(event, '([A-Z]+)([0-9]+)(?:\+([0-9]+))?', 1),
                                         lambda c: c IN ('Y', 'RSY', 'R')))), 0) AS BIGINT) AS Cards
FROM appearances GROUP BY coach
"""


# Penalty codes: penalty scored, penalty missed.
PENALTY_CODE = "P"
MISSED_PENALTY_CODE = "MP"


def penalty_conversion(a: DataFrame) -> DataFrame:
    """Penalties scored (P) and missed (MP) per (team, player_name), with the conversion rate.

    Counted per row from the event codes and then summed; pairs without a
    penalty are absent. Rate is Scored / (Scored + Missed).
    """
    codes = F.regexp_extract_all(F.col("event"), F.lit(TOKEN_PATTERN), 1)

    def count_of(code: str):
        return F.size(F.filter(codes, lambda c: c == code))

    per_row = a.filter(F.col("event").isNotNull()).select(
        "team", "player_name", count_of(PENALTY_CODE).alias("p"), count_of(MISSED_PENALTY_CODE).alias("mp")
    )
    return (
        per_row.filter((F.col("p") + F.col("mp")) > 0)
        .groupBy(F.col("team").alias("Team"), F.col("player_name").alias("PlayerName"))
        .agg(F.sum("p").cast("bigint").alias("Scored"), F.sum("mp").cast("bigint").alias("Missed"))
        .withColumn("Rate", F.col("Scored") / (F.col("Scored") + F.col("Missed")))
    )


PENALTY_CONVERSION_SQL = (
    _TOKENS_SQL
    + """
SELECT Team, PlayerName, Scored, Missed, Scored / (Scored + Missed) AS Rate FROM (
  SELECT team || '' AS Team, player_name AS PlayerName,
         count(*) FILTER (WHERE code = 'P') AS Scored,
         count(*) FILTER (WHERE code = 'MP') AS Missed
  FROM tokens WHERE code IN ('P', 'MP') GROUP BY team, player_name
)
"""
)
