"""The seven questions and their row sets: golden rows, edge cases and SQL parity."""

import os

import pytest
from table_helpers import duck, duck_rows, rows_of, scale_dir

from touchline.functions.events import goal_marks, has_goal, minute_key
from touchline.operators import questions as q
from touchline.schema import APPEARANCE_SCHEMA

# Invented appearance rows that separate the intended semantics from the
# obvious misreadings: repeated rows, case variants, own goals, penalties,
# several goals in one row, digits run together, a trailing empty field.
GOLDEN_LINES = """\
1,101,TUR,COACH A,S,1,ALPHA,GK,
1,102,TUR,COACH A,S,1,ALPHA,GK,Y30'
1,101,TUR,COACH A,N,12,BENCH,,
1,101,TUR,COACH A,S,9,ŞAHİN,C,G1'
1,101,TUR,COACH A,S,9,ŞAHİN,C,G1'
1,103,tur,COACH A,S,5,LOWER,,
1,201,ARG,COACH B,N,19,MESSI,,I75' G88'
1,202,ARG,COACH B,N,19,MESSI,,
2,203,ARG,COACH B,S,10,MESSI,C,G3' G45'
2,204,ARG,COACH B,S,10,Messi,C,G65'
1,301,BRA,COACH C,S,10,RIVALDO,,P87'
1,302,BRA,COACH C,S,10,RIVALDO,,G25' G59'
2,303,BRA,COACH C,S,10,RIVALDO,,G32' O72'
1,301,BRA,COACH C,S,6,OWNER,,OG11'
1,302,BRA,COACH C,S,9,TRIPLE,,G52' G64' G75'
1,401,GER,COACH D,S,11,QUAD,,G21' G47' G48' G83'
1,402,GER,COACH D,S,13,MIXED,,P12' G45' G78'
1,403,GER,COACH D,S,7,FIVE,,G22' G41' G44' G72' G75'
1,404,GER,COACH D,S,8,NOMIN,,G
1,405,GER,COACH D,S,4,ADDED,,G90+2'
1,406,GER,COACH D,S,3,FAKE,,G5' G6' OG7'
1,407,GER,COACH D,S,2,TIE,,G11
1,408,GER,COACH D,S,14,EXTRA,,G9',ignored"""


@pytest.fixture(scope="module")
def golden(spark):
    rows = [tuple(line.split(",", -1)[:9]) for line in GOLDEN_LINES.split("\n")]
    return spark.createDataFrame(rows, APPEARANCE_SCHEMA)


def test_golden_answers(spark, golden):
    assert sorted(map(tuple, q.player_match_counts(golden).collect())) == [("MESSI", 3), ("RIVALDO", 3)]
    assert sorted(map(tuple, q.team_match_counts(golden).collect())) == [("ALPHA", 2), ("BENCH", 1), ("ŞAHİN", 2)]
    assert sorted(map(tuple, q.player_goal_events(golden).collect())) == [("MESSI", "G3' G45'"), ("MESSI", "I75' G88'")]
    assert sorted(map(tuple, q.team_scorers(golden).collect())) == [("OWNER", 1), ("RIVALDO", 2), ("TRIPLE", 1)]
    assert sorted(map(tuple, q.exact_goal_matches(golden).collect())) == [
        ("FAKE", "G5' G6' OG7'"),
        ("TRIPLE", "G52' G64' G75'"),
    ]
    assert [tuple(r) for r in q.earliest_goals(golden).collect()] == [
        (1, "ŞAHİN", "TUR", "G1'"),
        (1, "ŞAHİN", "TUR", "G1'"),
        (9, "EXTRA", "GER", "G9'"),
        (11, "OWNER", "BRA", "OG11'"),
        (11, "TIE", "GER", "G11"),
        (65, "Messi", "ARG", "G65'"),
        (345, "MESSI", "ARG", "G3' G45'"),
        (567, "FAKE", "GER", "G5' G6' OG7'"),
        (902, "ADDED", "GER", "G90+2'"),
        (2559, "RIVALDO", "BRA", "G25' G59'"),
    ]


def test_absent_player_counts_zero(golden):
    assert sorted(map(tuple, q.player_match_counts(golden, ["NOBODY", "MESSI", "NOBODY"]).collect())) == [
        ("MESSI", 3),
        ("NOBODY", 0),
    ]


def test_sentinel_rows_sort_last(golden):
    rows = q.earliest_goals(golden, 17).collect()
    assert [r["PlayerName"] for r in rows[-2:]] == ["FIVE", "NOMIN"]
    assert {r["Minute"] for r in rows[-2:]} == {2147483647}
    assert [r["PlayerName"] for r in q.earliest_goals(golden, 4).collect()][-1] == "OWNER"


@pytest.mark.parametrize(
    "event,goal,marks,key",
    [
        ("G12", True, 1, 12),
        ("g12", False, 0, 12),
        ("G007", True, 1, 7),
        ("G000000000012", True, 1, 12),
        ("G-5", True, 1, 5),
        ("G90+2'", True, 1, 902),
        ("G3' G45'", True, 2, 345),
        ("G2147483646", True, 1, 2147483646),
        ("G2147483648", True, 1, 2147483647),
        ("G", True, 1, 2147483647),
        ("", False, 0, 2147483647),
        (None, None, None, None),
    ],
)
def test_event_expressions(spark, event, goal, marks, key):
    df = spark.createDataFrame([(event,)], "event string")
    row = df.select(has_goal("event"), goal_marks("event"), minute_key("event")).first()
    assert tuple(row) == (goal, marks, key)


def test_earliest_goals_prefix_law(spark, sf001):
    a = spark.read.parquet(os.path.join(sf001, "appearances.parquet"))
    k5 = [tuple(r) for r in q.earliest_goals(a, 5).collect()]
    k6 = [tuple(r) for r in q.earliest_goals(a, 6).collect()]
    assert k6[:5] == k5


def test_team_laws(spark, sf001):
    a = spark.read.parquet(os.path.join(sf001, "appearances.parquet"))
    counts = {r["PlayerName"]: r["MatchCount"] for r in q.team_match_counts(a, "BRA").collect()}
    scorers = {r["PlayerName"]: r["GoalsScored"] for r in q.team_scorers(a, "BRA").collect()}
    assert sum(counts.values()) == q.team_rows(a, "BRA").count()
    assert all(v <= counts[k] for k, v in scorers.items())


def test_results_survive_repartitioning(spark, sf001):
    a = spark.read.parquet(os.path.join(sf001, "appearances.parquet"))
    assert rows_of(q.team_scorers(a)) == rows_of(q.team_scorers(a.repartition(13)))
    assert [tuple(r) for r in q.earliest_goals(a).collect()] == [
        tuple(r) for r in q.earliest_goals(a.repartition(7, "event")).collect()
    ]


def test_earliest_goals_plans_a_top_k(spark, sf001):
    a = spark.read.parquet(os.path.join(sf001, "appearances.parquet"))
    plan = q.earliest_goals(a)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_filters_reach_parquet(spark, sf001):
    a = spark.read.parquet(os.path.join(sf001, "appearances.parquet"))
    plan = q.team_scorers(a)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(team), IsNotNull(event), EqualTo(team,BRA), StringContains(event,G)]" in plan
    assert "ReadSchema: struct<team:string,player_name:string,event:string>" in plan


SQL_PARITY = [
    ("player_match_counts", q.PLAYER_MATCH_COUNTS_SQL),
    ("team_match_counts", q.TEAM_MATCH_COUNTS_SQL),
    ("player_goal_events", q.PLAYER_GOAL_EVENTS_SQL),
    ("team_scorers", q.TEAM_SCORERS_SQL),
    ("exact_goal_matches", q.EXACT_GOAL_MATCHES_SQL),
    ("earliest_goals", q.EARLIEST_GOALS_SQL),
    ("goals_by_minute_order", q.GOALS_BY_MINUTE_ORDER_SQL),
    ("team_rows", q.TEAM_ROWS_SQL),
    ("player_rows", q.PLAYER_ROWS_SQL),
    ("goal_rows", q.GOAL_ROWS_SQL),
    ("event_keys", q.EVENT_KEYS_SQL),
    ("player_match_lists", q.PLAYER_MATCH_LISTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", SQL_PARITY, ids=[n for n, _ in SQL_PARITY])
def test_matches_sql(spark, data_root, scale, name, sql):
    tables = scale_dir(data_root, scale)
    a = spark.read.parquet(os.path.join(tables, "appearances.parquet"))
    df = getattr(q, name)(a)
    assert rows_of(df) == duck_rows(duck(tables), sql)


def test_line_count_matches_sql(spark, sf001):
    lines = spark.read.parquet(os.path.join(sf001, "appearance_lines.parquet"))
    assert rows_of(q.line_count(lines)) == duck_rows(duck(sf001), q.LINE_COUNT_SQL)
    assert q.line_count(lines.limit(0)).collect()[0]["lineCount"] == 0


def test_player_questions_with_most_frequent_name(spark, sf001):
    con = duck(sf001)
    top = con.execute(
        "SELECT player_name FROM appearances WHERE player_name IS NOT NULL "
        "GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1"
    ).fetchall()[0][0]
    a = spark.read.parquet(os.path.join(sf001, "appearances.parquet"))
    counts = {r["PlayerName"]: r["MatchCount"] for r in q.player_match_counts(a, [top, "NOBODY AT ALL"]).collect()}
    expected = con.execute("SELECT count(*) FROM appearances WHERE player_name = ?", [top]).fetchall()[0][0]
    assert counts == {top: expected, "NOBODY AT ALL": 0}
    assert q.player_rows(a, top).count() == expected
    events = sorted(r["GoalEvent"] for r in q.player_goal_events(a, top).collect())
    assert events and events == sorted(
        e for (e,) in con.execute(
            "SELECT event FROM appearances WHERE player_name = ? AND contains(event, 'G')", [top]
        ).fetchall()
    )


def test_player_match_counts_from_a_name_table(spark, golden):
    # An invented name table with a repeat, an absent name and a case variant.
    names = spark.createDataFrame([("MESSI",), ("NOBODY",), ("MESSI",), ("Messi",)], "PlayerName string")
    assert sorted(map(tuple, q.player_match_counts(golden, names).collect())) == [
        ("MESSI", 3),
        ("Messi", 1),
        ("NOBODY", 0),
    ]
