"""Answers worked out by hand from a few invented appearance rows and landing lines."""

import datetime as dt

import pytest
from touchline.operators import profiles as pr
from touchline.operators import questions as q
from touchline.operators import tokens as tk
from touchline.schema import APPEARANCE_SCHEMA

TWICE = "G3' G45'"
LATE = "G90+2' Y90+5'"
ROWS = [
    ("m1", "TUR", "ALP", TWICE),
    ("m1", "TUR", "ALP", TWICE),
    ("m2", "TUR", "BET", "OG11'"),
    ("m2", "BRA", "ALP", "P87' MP20' g5'"),
    ("m3", "BRA", "CID", LATE),
    (None, "BRA", "CID", None),
    ("m3", "BRA", "DOT", "G"),
]

IN_ORDER = {
    q.goals_by_minute_order: [
        (11, "BET", "TUR", "OG11'"),
        (345, "ALP", "TUR", TWICE),
        (345, "ALP", "TUR", TWICE),
        (902905, "CID", "BRA", LATE),
        (2147483647, "DOT", "BRA", "G"),
    ],
    lambda a: tk.earliest_true_goals(a, 3): [(3, None, "ALP", "TUR", TWICE), (3, None, "ALP", "TUR", TWICE), (45, None, "ALP", "TUR", TWICE)],
    lambda a: pr.top_scorers(a, 2): [(1, "ALP", 2), (2, "BET", 1)],
}

IN_ANY_ORDER = {
    lambda a: q.goal_rows(a).select("match_id", "player_name", "event"): [("m1", "ALP", TWICE), ("m1", "ALP", TWICE), ("m2", "BET", "OG11'"), ("m3", "CID", LATE), ("m3", "DOT", "G")],
    q.player_match_lists: [("ALP", ["m1", "m1"]), ("BET", ["m2"])],
    tk.true_goal_totals: [("BRA", "CID", 1), ("TUR", "ALP", 4)],
    tk.goal_minute_histogram: [(3, 2), (45, 2), (90, 1)],
    tk.event_code_counts: [("BRA", "G", 1), ("BRA", "MP", 1), ("BRA", "P", 1), ("BRA", "Y", 1), ("TUR", "G", 4), ("TUR", "OG", 1)],
    tk.coach_records: [("C", 3, 2, 7, 5, 1)],
    tk.penalty_conversion: [("BRA", "ALP", 1, 1, 0.5)],
    pr.all_team_scorers: [("BRA", "CID", 1), ("BRA", "DOT", 1), ("TUR", "ALP", 2), ("TUR", "BET", 1)],
    pr.all_player_match_counts: [("ALP", 3), ("BET", 1), ("CID", 2), ("DOT", 1)],
    pr.team_row_counts: [("BRA", 4), ("TUR", 3)],
    pr.goal_count_histogram: [(0, 1), (1, 3), (2, 2)],
    pr.player_distinct_matches: [("ALP", 2, 3), ("BET", 1, 1), ("CID", 1, 2), ("DOT", 1, 1)],
    pr.namesake_players: [("ALP", 2, 3)],
}


@pytest.fixture(scope="module")
def appearances(spark):
    return spark.createDataFrame([("1", match, team, "C", "S", "9", player, None, event) for match, team, player, event in ROWS], APPEARANCE_SCHEMA)


@pytest.mark.parametrize("question", IN_ORDER)
def test_ordered_answers(appearances, question):
    assert [tuple(r) for r in question(appearances).collect()] == IN_ORDER[question]


@pytest.mark.parametrize("question", IN_ANY_ORDER)
def test_answers(appearances, question):
    assert sorted(tuple(r) for r in question(appearances).collect()) == IN_ANY_ORDER[question]


def test_lineups(spark):
    def listed(match, starters, captains):
        positions = ["C"] * captains + ["GK"] + [None] * (starters - captains - 1)
        return [("1", match, "TUR", "C", "S", "9", f"P{i}", position, None) for i, position in enumerate(positions)]

    bench = [("1", "m1", "TUR", "C", "N", "9", "SUB", "GK", None), ("1", "m1", "TUR", "C", None, "9", "?", None, None)]
    rows = listed("m1", 11, 1) + bench + listed("m2", 10, 1) + listed("m3", 11, 2)
    found = pr.lineup_checks(spark.createDataFrame(rows, APPEARANCE_SCHEMA)).collect()
    assert sorted(tuple(r) for r in found) == [("m1", "TUR", 11, 1, 2, 1, 13, True), ("m2", "TUR", 10, 0, 1, 1, 10, False), ("m3", "TUR", 11, 0, 1, 2, 11, False)]


def test_career_spans(spark):
    listed = [("9", "m1", "ALP"), ("10", "m2", "ALP"), ("10", "m3", "ALP"), ("10", "m3", "ALP"), ("round", "match", "player"), ("3", "m4", None)]
    rows = [(number, match, "TUR", "C", "S", "9", player, None, None) for number, match, player in listed]
    found = pr.player_career_span(spark.createDataFrame(rows, APPEARANCE_SCHEMA)).collect()
    assert sorted(tuple(r) for r in found) == [("ALP", "TUR", 9, 10, 2, 3, 4), ("player", "TUR", None, None, 1, 1, 1)]
