"""How players' careers went from round to round.

Everything here takes cleaned appearance rows. Rounds are whole numbers in ascending order; rows
whose round isn't one of up to 18 digits are left out.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.dealing import deal
from touchline.operators.matches import goals_of_row


def _by_round(clean: DataFrame) -> DataFrame:
    numbered = F.when(F.col("round_id").rlike(r"\A[0-9]{1,18}\z"), F.col("round_id")).cast("bigint")
    return clean.select(numbered.alias("Round"), F.col("team").alias("Team"), F.col("player_name").alias("PlayerName"), "event").where("Round IS NOT NULL")


def squad_spells(clean: DataFrame) -> DataFrame:
    """The unbroken spells of each player in a team's squad, and the team's rounds missed in between.

    A team's rounds are numbered without gaps. A player's own numbering keeps pace with that as
    long as no round is missed, so the difference of the two tells spells apart. Rows are
    dealt twice, by the team's round and by player.
    """
    count = clean.count()
    listed = deal(_by_round(clean).select("Team", "PlayerName", "Round"), count, "Team", "Round").distinct()
    rounds = listed.select("Team", "Round").distinct().withColumn("n", F.row_number().over(Window.partitionBy("Team").orderBy("Round")))
    player = Window.partitionBy("Team", "PlayerName")
    numbered = deal(listed.join(deal(rounds, count, "Team", "Round"), ["Team", "Round"]), count, "Team", "PlayerName")
    runs = numbered.withColumn("run", F.col("n") - F.row_number().over(player.orderBy("n")))
    spells = runs.groupBy("Team", "PlayerName", "run").agg(
        F.min("Round").alias("FirstRound"), F.max("Round").alias("LastRound"), F.count("*").alias("Rounds"), F.min("n").alias("from"), F.max("n").alias("to")
    )
    missed = F.col("from") - F.lag("to").over(player.orderBy("from")) - 1
    number = F.row_number().over(player.orderBy("from")).cast("bigint")
    return spells.select("Team", "PlayerName", number.alias("Spell"), "FirstRound", "LastRound", "Rounds", missed.cast("bigint").alias("Missed"))


def scoring_record_history(clean: DataFrame, stored: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Every round that raised the highest career total of goals (G and P), with the players who then held it.

    Totals run along each player's own rounds. The record runs along all rounds: these are
    dealt into ranges, and each range starts from the highest total of the ranges before it.
    `stored` writes a table and reads it back, which fixes the ranges.
    """
    scorers = _by_round(clean).withColumn("goals", goals_of_row()).where("goals > 0")
    scored = scorers.groupBy("Team", "PlayerName", "Round").agg(F.sum("goals").alias("scored"))
    so_far = F.sum("scored").over(Window.partitionBy("Team", "PlayerName").orderBy("Round"))
    totals = stored(scored.select("Team", "PlayerName", "Round", so_far.alias("Goals")))
    tops = totals.groupBy("Round").agg(F.max("Goals").alias("top"))
    tops = stored(tops.repartitionByRange("Round").withColumn("range", F.spark_partition_id()))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = tops.groupBy("range").agg(F.max("top").alias("most")).select("range", F.max("most").over(earlier).alias("held"))
    within = Window.partitionBy("range").orderBy("Round").rowsBetween(Window.unboundedPreceding, -1)
    before = F.greatest(F.lit(0), "held", F.max("top").over(within))
    records = tops.join(F.broadcast(ranges), "range").withColumn("before", before).where("top > before")
    return totals.join(records.select("Round", F.col("top").alias("Goals")), ["Round", "Goals"]).select("Round", "Team", "PlayerName", "Goals")
