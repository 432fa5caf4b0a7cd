"""Results and plans on skewed input: a team holding a third of the rows and one row repeated."""

import collections

import pytest

from touchline.operators import profiles as pr
from touchline.schema import APPEARANCE_SCHEMA


@pytest.fixture(scope="module")
def skewed(spark):
    # Invented appearances: team HOT holds a third of the rows, and one HOT row repeats 300 times.
    rows = []
    for i in range(600):
        team = "HOT" if i % 3 == 0 else f"T{i % 17}"
        event = f"G{i % 90 + 1}'" if i % 4 == 0 else ""
        rows.append(("1", str(i // 22), team, "C", "S", "9", f"P{i % 41}", "", event))
    rows += [("1", "999", "HOT", "C", "S", "9", "P0", "", "G5'")] * 300
    return rows, spark.createDataFrame(rows, APPEARANCE_SCHEMA).repartition(8)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_grouped_counts_on_skew(skewed):
    rows, a = skewed
    expected = collections.Counter((r[2], r[6]) for r in rows)
    got = {(r["Team"], r["PlayerName"]): r["MatchCount"] for r in pr.all_team_match_counts(a).collect()}
    assert got == dict(expected)
    assert "partial_count" in _plan(pr.all_team_match_counts(a))


def test_per_team_top_k_on_skew(skewed):
    rows, a = skewed
    ranked = pr.earliest_goals_per_team(a, 3).collect()
    got = [(r["Rank"], r["Minute"], r["PlayerName"]) for r in ranked if r["Team"] == "HOT"]
    hot = sorted((int(r[8][1:-1]), r[6], r[8]) for r in rows if r[2] == "HOT" and "G" in r[8])
    assert sorted(got) == [(i + 1, m, p) for i, (m, p, _) in enumerate(hot[:3])]
    assert _plan(pr.earliest_goals_per_team(a, 3)).count("WindowGroupLimit") == 2
