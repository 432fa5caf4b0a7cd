"""Minutes played, from line-ups, substitutions and dismissals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.events import token_code, token_minute, token_strings
from touchline.operators.dealing import deal
from touchline.operators.matches import MATCH, goals, goals_of_row, results

NORMAL_TIME, EXTRA_TIME = 90, 120
_ENTERS = ("I",)
_LEAVES = ("O", "R", "RSY")


def playing_times(a: DataFrame) -> DataFrame:
    """When each row's player was on the pitch: round_id, match_id, team, player_name, goals, entered and left (null: never played).

    Takes cleaned appearance rows. A starter plays from the kick-off and a substitute from
    the first I token; both play until the first O, R or RSY token from then on, or to the
    end. A match in which anything happens after minute 90 lasts 120 minutes. Added time and
    minutes above 120 don't count. Only the matches with extra time are joined, one row for each.
    The result is dealt by match.
    """
    match, count = list(MATCH), a.count()
    times = F.transform(token_strings("event"), lambda t: F.struct(token_code(t).alias("code"), token_minute(t).alias("minute")))
    rows = deal(a, count, *match).select(
        *match,
        "team",
        "player_name",
        F.coalesce(F.col("lineup") == "S", F.lit(False)).alias("starts"),
        goals_of_row().alias("goals"),
        F.filter(times, lambda t: t["minute"] <= EXTRA_TIME).alias("times"),
    )

    def first(codes: tuple[str, ...], since: Column) -> Column:
        chosen = F.filter("times", lambda t: t["code"].isin(*codes) & (t["minute"] >= since))
        return F.array_min(F.transform(chosen, lambda t: t["minute"]))

    longer = deal(rows.filter(F.exists("times", lambda t: t["minute"] > NORMAL_TIME)).select(*match), count, *match).distinct()
    entered = rows.withColumn("entered", F.when(F.col("starts"), F.lit(0)).otherwise(first(_ENTERS, F.lit(0))).cast("bigint"))
    stays = entered.select(*match, "team", "player_name", "goals", "entered", first(_LEAVES, F.col("entered")).alias("exit"))
    end = F.when(F.col("longer"), EXTRA_TIME).otherwise(NORMAL_TIME)
    left = F.when(F.col("entered").isNotNull(), F.coalesce("exit", end)).alias("left")
    return stays.join(longer.withColumn("longer", F.lit(True)), match, "left").select(*match, "team", "player_name", "goals", "entered", left)


def player_minutes(a: DataFrame) -> DataFrame:
    """Appearances, minutes, goals and goals per 90 minutes of each (team, player_name), by `playing_times`.

    Goals are G and P tokens, whether the player's time is known or not.
    """
    return (
        playing_times(a)
        .groupBy(F.col("team").alias("Team"), F.col("player_name").alias("PlayerName"))
        .agg(
            F.count("entered").alias("Appearances"),
            F.coalesce(F.sum(F.col("left") - F.col("entered")), F.lit(0)).cast("bigint").alias("Minutes"),
            F.sum("goals").cast("bigint").alias("Goals"),
        )
        .withColumn("GoalsPer90", F.try_divide(90.0 * F.col("Goals"), F.col("Minutes")))
    )


def goals_while_playing(a: DataFrame) -> DataFrame:
    """Goals for and against the team of each (team, player_name), in the player's time and in the whole matches.

    Takes cleaned appearance rows and counts matches with two teams. A goal falls into a row's
    time after the minute of entering, up to that of leaving; goals without a minute fall into
    nobody's. Rows are dealt by match once and meet the short list of its moments with goals.
    """
    moment = F.struct("Minute", "Team", "Scored")
    moments = goals(a).groupBy("RoundId", "MatchId", "Minute", "Team").agg(F.sum("Scored").alias("Scored")).where("Minute IS NOT NULL")
    moments = moments.groupBy("RoundId", "MatchId").agg(F.collect_list(moment).alias("moments"))
    teams = results(a).select("RoundId", "MatchId", "Team", F.col("GoalsFor").alias("all_for"), F.col("GoalsAgainst").alias("all_against"))
    teams = teams.join(moments, ["RoundId", "MatchId"], "left").withColumnsRenamed({"RoundId": "round_id", "MatchId": "match_id"})
    teams = deal(teams, a.count(), *MATCH)
    played = playing_times(a).where("entered IS NOT NULL")
    rows = played.withColumnRenamed("team", "own").join(teams, list(MATCH)).where("own = Team")

    def scored(own: bool) -> Column:
        during = F.filter("moments", lambda m: (m["Minute"] > F.col("entered")) & (m["Minute"] <= F.col("left")) & ((m["Team"] == F.col("Team")) == own))
        return F.coalesce(F.aggregate(during, F.lit(0).cast("bigint"), lambda total, m: total + m["Scored"]), F.lit(0))

    sums = {"GoalsFor": scored(True), "GoalsAgainst": scored(False), "MatchGoalsFor": F.col("all_for"), "MatchGoalsAgainst": F.col("all_against")}
    return rows.groupBy("Team", F.col("player_name").alias("PlayerName")).agg(*[F.sum(c).alias(name) for name, c in sums.items()])
