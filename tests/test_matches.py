"""Results, score timelines and ratings: worked examples, SQL, and the equations that ratings solve."""

import numpy as np
import pytest
from table_helpers import duck, duck_rows, rows_of, scale_dir

from touchline.operators import matches as mt
from touchline.operators.ratings import team_ratings
from touchline.plans import matches as pm


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    "job,sql",
    [(pm.match_scores, mt.MATCH_SCORES_SQL), (pm.round_standings, mt.ROUND_STANDINGS_SQL), (pm.score_timeline, mt.SCORE_TIMELINE_SQL)],
    ids=["scores", "standings", "timeline"],
)
def test_matches_sql(spark, data_root, scale, job, sql):
    tables = scale_dir(data_root, scale)
    assert rows_of(job(spark, tables)) == duck_rows(duck(tables), sql)


def test_scored_goals_add_up(spark, data_root):
    tables = scale_dir(data_root, "sf0.001")
    scored = pm.score_timeline(spark, tables).groupBy("RoundId", "Team").sum("Scored")
    assert rows_of(scored) == rows_of(pm.round_standings(spark, tables).where("GoalsFor > 0").select("RoundId", "Team", "GoalsFor"))


def solved(sides):
    """Records and ratings by solving all equations at once."""
    teams = sorted({s["Team"] for s in sides})
    place = {t: i for i, t in enumerate(teams)}
    left, right, record = 2 * np.eye(len(teams)), np.ones(len(teams)), np.zeros((len(teams), 4), int)
    for s in sides:
        i, ahead = place[s["Team"]], np.sign(s["GoalsFor"] - s["GoalsAgainst"])
        left[i, i] += 1
        left[i, place[s["Opponent"]]] -= 1
        right[i] += ahead / 2
        record[i, [0, 2 - ahead]] += 1
    return [(t, *map(int, n), r) for t, n, r in zip(teams, record, np.linalg.solve(left, right), strict=True)]


def test_ratings_of_teams_that_never_meet(spark):
    """Two groups of invented teams; in one, a team has met another five hundred times."""
    rows = [("AAA", "BBB", 1, 0), ("BBB", "AAA", 0, 1)] + [("CCC", "DDD", 2, 1), ("DDD", "CCC", 1, 2)] * 500 + [("DDD", "EEE", 0, 0), ("EEE", "DDD", 0, 0)]
    sides = spark.createDataFrame(rows, "Team string, Opponent string, GoalsFor long, GoalsAgainst long")
    found = {r["Team"]: r["Rating"] for r in team_ratings(sides).collect()}
    assert found == pytest.approx({r[0]: r[5] for r in solved(sides.collect())}, abs=1e-9)
    assert (found["AAA"], found["BBB"]) == pytest.approx((0.625, 0.375))
    assert sum(found.values()) == pytest.approx(2.5)
    assert team_ratings(sides.where("false")).count() == 0
