"""One scale for all teams, from who beat whom.

A team's rating depends on those of its opponents, so all ratings solve one large system of
linear equations, with an equation for each team. It is solved by conjugate gradients: each
step multiplies the table of pairings with the current direction, which is a join and a sum.
No team's matches are ever gathered in one place, and only a few sums reach the driver.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.sinks.storage import new_folder, remove_own_folder


def team_ratings(sides: DataFrame, tolerance: float = 1e-13) -> DataFrame:
    """Rating, matches, wins, draws and losses of each team, from the two sides of every match.

    Ratings satisfy, for all teams at once: Rating * (Matches + 2) = 1 + (Wins - Losses) / 2 +
    the ratings of the opponents, one for each match. They average 0.5. The search ends when no
    equation is off by more than `tolerance` times its Matches + 2; a rating is then off by no
    more than half the largest such error. Each step is written to the shared folder, which
    cuts the lineage, and the step before it is deleted.
    """
    spark = sides.sparkSession
    folders: list[str] = []

    def stored(df: DataFrame) -> DataFrame:
        folders.append(new_folder(spark, "ratings"))
        df.write.parquet(folders[-1])
        return spark.read.schema(df.schema).parquet(folders[-1])

    ahead = F.col("GoalsFor") - F.col("GoalsAgainst")
    pairings = stored(
        sides.groupBy("Team", "Opponent").agg(F.count("*").alias("n"), F.count_if(ahead > 0).alias("wins"), F.count_if(ahead < 0).alias("losses"))
    )
    teams = pairings.groupBy("Team").agg(F.sum("n").alias("n"), F.sum("wins").alias("wins"), F.sum("losses").alias("losses"))

    def opponents_sum(of: DataFrame, column: str) -> DataFrame:
        met = pairings.join(of.select(F.col("Team").alias("Opponent"), column), "Opponent")
        return met.groupBy("Team").agg(F.sum(F.col("n") * F.col(column)).alias("met"))

    # From ratings of 0.5 the equations are off by half of wins minus losses. x is the rating, r what is missing, p the direction.
    missing = (F.col("wins") - F.col("losses")) / 2
    state = teams.withColumn("d", F.col("n") + 2.0).withColumn("x", F.lit(0.5)).withColumn("r", missing).withColumn("p", missing / F.col("d"))
    state = stored(state)
    while True:
        steps = stored(state.join(opponents_sum(state, "p"), "Team").withColumn("q", F.col("d") * F.col("p") - F.col("met")).drop("met"))
        r, p, q, d = (F.col(c) for c in "rpqd")
        sums = steps.agg(F.sum(p * q), F.sum(r * r / d), F.sum(r * q / d), F.sum(q * q / d), F.max(F.abs(r) / d)).first()
        pq, rr, rq, qq, off = (x or 0.0 for x in sums)
        if off <= tolerance or pq <= 0:
            break
        size = rr / pq
        turn = max(0.0, rr - 2 * size * rq + size * size * qq) / rr
        left = r - size * q
        state = steps.select("Team", "n", "wins", "losses", "d", (F.col("x") + size * p).alias("x"), left.alias("r"), (left / d + turn * p).alias("p"))
        for folder in folders[1:-1]:
            remove_own_folder(spark, folder)
            folders.remove(folder)
    draws = F.col("n") - F.col("wins") - F.col("losses")
    return steps.select("Team", F.col("n").alias("Matches"), F.col("wins").alias("Wins"), draws.alias("Draws"), F.col("losses").alias("Losses"), F.col("x").alias("Rating"))
