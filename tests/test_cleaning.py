"""Cleaning and playing time, on rows invented for the tests."""

import unicodedata

import pyarrow as pa
from touchline.operators.playing_time import player_minutes
from touchline.schema import APPEARANCE_COLUMNS

_SCHEMA = ", ".join(f"{c} string" for c in APPEARANCE_COLUMNS)


def _row(match="7", team="AAA", player="ONE", event="", lineup="S", coach="C"):
    return ("1", match, team, coach, lineup, "9", player, None, event)


def test_minutes_follow_entries_exits_and_extra_time(spark):
    rows = [
        _row(player="FULL", event="G10' P20' OG30'"),
        _row(player="OFF", event="O70'"),
        _row(player="ON", event="I60' G999'", lineup="N"),
        _row(player="BOTH", event="O80' I60'", lineup="N"),
        _row(player="BENCH", event=None, lineup="N"),
        _row(player="ODD", event="O20' I60'", lineup=None),
        _row(match="8", player="FULL", event="Y105'"),
        _row(match="8", player="SENT", event="RSY90+3'"),
        _row(match="8", player="LATE", event="I91'", lineup="N"),
    ]
    found = {r.PlayerName: tuple(r)[2:] for r in player_minutes(spark.createDataFrame(rows, _SCHEMA)).collect()}
    assert found == {
        "FULL": (2, 210, 2, 180 / 210),
        "OFF": (1, 70, 0, 0.0),
        "ON": (1, 30, 1, 3.0),
        "BOTH": (1, 20, 0, 0.0),
        "BENCH": (0, 0, 0, None),
        "ODD": (1, 30, 0, 0.0),
        "SENT": (1, 90, 0, 0.0),
        "LATE": (1, 29, 0, 0.0),
    }
