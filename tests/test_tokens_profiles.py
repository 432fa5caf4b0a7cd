"""Token-level statistics and all-teams profiles: SQL parity, brute force and laws."""

import collections
import os
import re

import pyarrow.parquet as pq
import pytest
from table_helpers import duck, duck_rows, rows_of, scale_dir
from touchline.operators import profiles as pr
from touchline.operators import tokens as tk

SQL_PARITY = [
    (tk.event_tokens_table, tk.EVENT_TOKENS_SQL),
    (tk.true_goal_totals, tk.TRUE_GOAL_TOTALS_SQL),
    (tk.goal_minute_histogram, tk.GOAL_MINUTE_HISTOGRAM_SQL),
    (tk.event_code_counts, tk.EVENT_CODE_COUNTS_SQL),
    (tk.earliest_true_goals, tk.EARLIEST_TRUE_GOALS_SQL),
    (tk.match_team_goals, tk.MATCH_TEAM_GOALS_SQL),
    (tk.true_hat_tricks, tk.TRUE_HAT_TRICKS_SQL),
    (pr.all_team_match_counts, pr.ALL_TEAM_MATCH_COUNTS_SQL),
    (pr.all_team_scorers, pr.ALL_TEAM_SCORERS_SQL),
    (pr.all_player_match_counts, pr.ALL_PLAYER_MATCH_COUNTS_SQL),
    (pr.team_row_counts, pr.TEAM_ROW_COUNTS_SQL),
    (pr.goal_count_histogram, pr.GOAL_COUNT_HISTOGRAM_SQL),
    (pr.earliest_goals_per_team, pr.EARLIEST_GOALS_PER_TEAM_SQL),
    (pr.top_scorers, pr.TOP_SCORERS_SQL),
    (pr.player_distinct_matches, pr.PLAYER_DISTINCT_MATCHES_SQL),
    (pr.namesake_players, pr.NAMESAKE_PLAYERS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", SQL_PARITY, ids=[f.__name__ for f, _ in SQL_PARITY])
def test_matches_sql(spark, data_root, scale, fn, sql):
    tables = scale_dir(data_root, scale)
    a = spark.read.parquet(os.path.join(tables, "appearances.parquet"))
    assert rows_of(fn(a)) == duck_rows(duck(tables), sql)


TOKEN = re.compile(r"([A-Z]+)([0-9]+)(?:\+([0-9]+))?")


def brute_tokens(event):
    if event is None:
        return []
    out = []
    for m in TOKEN.finditer(event):
        minute = int(m.group(2)) if len(m.group(2)) <= 18 else None
        added = int(m.group(3)) if m.group(3) and len(m.group(3)) <= 9 and int(m.group(3)) < 2**31 else None
        out.append((m.group(1), minute, added))
    return out


def test_event_tokens_match_python_tokenizer(spark, data_root):
    tables = scale_dir(data_root, "odd")
    path = os.path.join(tables, "appearances.parquet")
    events = pq.read_table(path, columns=["event"]).column("event").to_pylist()
    expected = collections.Counter(
        (e, pos, *tok) for e in events for pos, tok in enumerate(brute_tokens(e), start=1)
    )
    a = spark.read.parquet(path)
    got = collections.Counter(
        (r["event"], r["pos"], r["code"], r["minute"], r["added"])
        for r in tk.event_tokens_table(a).select("event", "pos", "code", "minute", "added").collect()
    )
    assert got == expected


def test_token_examples(spark):
    # Invented event strings covering added time, own goals, lower case and overlong minutes.
    a = spark.createDataFrame(
        [
            ("1", "1", "T", "P", "G90+2'"),
            ("1", "1", "T", "P", "I75' G88'"),
            ("1", "1", "T", "P", "OG7' g12' G"),
            ("1", "1", "T", "P", "G9' G10+1' G80'"),
            ("1", "1", "T", "P", "G5' G6' OG7'"),
            ("1", "1", "T", "P", "G12345678901234567890'"),
            ("1", "1", "T", "P", None),
        ],
        "round_id string, match_id string, team string, player_name string, event string",
    )
    toks = [(r["event"], r["pos"], r["code"], r["minute"], r["added"]) for r in tk.event_tokens_table(a).collect()]
    assert ("G90+2'", 1, "G", 90, 2) in toks
    assert ("I75' G88'", 2, "G", 88, None) in toks
    assert ("OG7' g12' G", 1, "OG", 7, None) in toks and len([t for t in toks if t[0] == "OG7' g12' G"]) == 1
    assert ("G12345678901234567890'", 1, "G", None, None) in toks
    hat = [r["Event"] for r in tk.true_hat_tricks(a).collect()]
    assert hat == ["G9' G10+1' G80'"]


def test_approx_quantiles_rank_error(spark, sf001):
    a = spark.read.parquet(os.path.join(sf001, "appearances.parquet"))
    minutes = collections.defaultdict(list)
    for r in tk._goal_tokens(a, "team").filter("team IS NOT NULL").collect():
        minutes[r["team"]].append(r["minute"])
    got = {r["Team"]: r for r in tk.approx_goal_minute_quantiles(a).collect()}
    assert set(got) == set(minutes)
    for team, values in minutes.items():
        values.sort()
        n = len(values)
        row = got[team]
        assert row["Goals"] == n
        for col, p in (("P50", 0.5), ("P90", 0.9)):
            positions = [i for i, v in enumerate(values) if v == row[col]]
            assert positions, (team, col)
            assert min(abs(i - p * n) for i in positions) <= max(1.0, 0.01 * n), (team, col)


def test_approx_distinct_within_ten_percent(spark, data_root):
    tables = scale_dir(data_root, "odd")
    a = spark.read.parquet(os.path.join(tables, "appearances.parquet"))
    exact = {
        t: (d, n)
        for t, d, n in duck(tables)
        .execute("SELECT team, count(DISTINCT player_name), count(*) FROM appearances GROUP BY team")
        .fetchall()
    }
    got = {r["Team"]: (r["Players"], r["Rows"]) for r in pr.approx_distinct_players_per_team(a).collect()}
    assert set(got) == set(exact)
    for team, (d, n) in exact.items():
        assert got[team][1] == n
        assert abs(got[team][0] - d) <= 0.1 * d


def test_earliest_goals_per_team_plans_group_limit(spark, sf001):
    a = spark.read.parquet(os.path.join(sf001, "appearances.parquet"))
    plan = pr.earliest_goals_per_team(a)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_card_totals_match_sql(spark, data_root, scale):
    tables = scale_dir(data_root, scale)
    a = spark.read.parquet(os.path.join(tables, "appearances.parquet"))
    assert rows_of(tk.card_totals(a)) == duck_rows(duck(tables), tk.CARD_TOTALS_SQL)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_team_goal_timing_matches_sql(spark, data_root, scale):
    tables = scale_dir(data_root, scale)
    a = spark.read.parquet(os.path.join(tables, "appearances.parquet"))
    got = rows_of(tk.team_goal_timing(a))
    assert got == duck_rows(duck(tables), tk.TEAM_GOAL_TIMING_SQL)
    shares = collections.defaultdict(float)
    for team, _, _, share in got:
        shares[team] += share
    assert all(abs(v - 1.0) < 1e-6 for v in shares.values())


def test_team_goal_timing_intervals(spark):
    # An invented event with goals at interval edges, in added time and in extra time.
    a = spark.createDataFrame(
        [("1", "1", "T", "P", "G0' G15' G16' G45+2' G90' G91' G120+1'")],
        "round_id string, match_id string, team string, player_name string, event string",
    )
    got = {r["Interval"]: r["Goals"] for r in tk.team_goal_timing(a).collect()}
    assert got == {1: 2, 2: 1, 3: 1, 6: 1, 7: 2}


def test_token_counts_without_ansi_mode(spark):
    # Invented rows, one with a null event.
    a = spark.createDataFrame(
        [("1", "7", "T", "P", None), ("1", "7", "T", "P", "G1' Y2'"), ("1", "8", "T", "Q", "")],
        "round_id string, match_id string, team string, player_name string, event string",
    )
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        goals = sorted(tuple(r) for r in tk.match_team_goals(a).collect())
        cards = [tuple(r) for r in tk.card_totals(a).collect()]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert goals == [("7", "T", 1, 2), ("8", "T", 0, 1)]
    assert cards == [("T", "1", 1, 0, 0)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_substitution_summary_matches_sql(spark, data_root, scale):
    tables = scale_dir(data_root, scale)
    a = spark.read.parquet(os.path.join(tables, "appearances.parquet"))
    assert rows_of(tk.substitution_summary(a)) == duck_rows(duck(tables), tk.SUBSTITUTION_SUMMARY_SQL)


def test_substitution_summary_example(spark):
    # Invented rows: a substitution pair, a late one in added time and a lower-case code.
    a = spark.createDataFrame(
        [
            ("1", "5", "T", "A", "O60' G70'"),
            ("1", "5", "T", "B", "I60'"),
            ("1", "5", "T", "C", "I85+2' i90'"),
            ("1", "5", "U", "D", "G1'"),
        ],
        "round_id string, match_id string, team string, player_name string, event string",
    )
    assert [tuple(r) for r in tk.substitution_summary(a).collect()] == [("5", "T", 2, 1, 60, 85)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_coach_records_match_sql(spark, data_root, scale):
    tables = scale_dir(data_root, scale)
    a = spark.read.parquet(os.path.join(tables, "appearances.parquet"))
    assert rows_of(tk.coach_records(a)) == duck_rows(duck(tables), tk.COACH_RECORDS_SQL)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_lineup_checks_match_sql(spark, data_root, scale):
    tables = scale_dir(data_root, scale)
    a = spark.read.parquet(os.path.join(tables, "appearances.parquet"))
    got = rows_of(pr.lineup_checks(a))
    assert got == duck_rows(duck(tables), pr.LINEUP_CHECKS_SQL)
    assert any(r[-1] for r in got) and not all(r[-1] for r in got)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_player_career_span_matches_sql(spark, data_root, scale):
    tables = scale_dir(data_root, scale)
    a = spark.read.parquet(os.path.join(tables, "appearances.parquet"))
    assert rows_of(pr.player_career_span(a)) == duck_rows(duck(tables), pr.PLAYER_CAREER_SPAN_SQL)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_penalty_conversion_matches_sql(spark, data_root, scale):
    tables = scale_dir(data_root, scale)
    a = spark.read.parquet(os.path.join(tables, "appearances.parquet"))
    got = rows_of(tk.penalty_conversion(a))
    assert got == duck_rows(duck(tables), tk.PENALTY_CONVERSION_SQL)
    assert got
