"""Hand-worked results: match scores, standings, stored answers and time zones."""

import os

import pytest
from table_helpers import rows_of

from touchline.operators.tournaments import load_tournament_summary
from touchline.plans import questions as pq
from touchline.schema import APPEARANCE_COLUMNS, TOURNAMENT_SCHEMA
from touchline.sinks.storage import shared_dir


def _appearances(spark, rows):
    """Appearance rows from (round, match, team, player, event); invented for the tests."""
    full = [(r, m, t, "C", "S", "1", p, "", e) for r, m, t, p, e in rows]
    return spark.createDataFrame(full, ", ".join(f"{c} string" for c in APPEARANCE_COLUMNS))


def _lines(spark, folder, texts, first_id=0, at="2026-03-31 23:30:00"):
    rows = [(first_id + i, f"f{first_id}.csv", i + 1, t) for i, t in enumerate(texts)]
    lines = spark.createDataFrame(rows, "line_id long, file_name string, line_no int, line string")
    lines.selectExpr("line_id", "file_name", "line_no", f"timestamp'{at}' AS loaded_at", "line").coalesce(1).write.mode("append").parquet(folder)


def test_a_plain_call_stores_and_prints_its_answer(spark, scratch):
    _appearances(spark, [("1", "m", "BRA", "ONE", "G1'"), ("1", "m", "BRA", "ONE", "G2' G3'")]).write.parquet(f"{scratch}/appearances.parquet")
    answers = f"{shared_dir(spark)}/touchline/answers/team_scorers"
    before = spark.read.json(answers).count() if os.path.isdir(answers.removeprefix("file:")) else 0
    assert rows_of(pq.team_scorers(spark, scratch)) == [("ONE", 2)]
    assert spark.read.json(answers).count() == before + 1
    assert '{"PlayerName":"ONE","GoalsScored":2}' in [r[0] for r in spark.read.text(f"{answers}_printed").collect()]


def test_attendance_with_a_line_break_is_no_number(spark):
    row = {f.name: "x" if f.dataType.typeName() == "string" else 1 for f in TOURNAMENT_SCHEMA}
    t = spark.createDataFrame([row | {"attendance": v} for v in ("363.000\r", "363.000\n", "363.000")], TOURNAMENT_SCHEMA)
    assert [r["attendance"] for r in load_tournament_summary(t).collect()] == [None, None, 363000]
