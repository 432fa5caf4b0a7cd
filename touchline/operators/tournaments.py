"""The tournament summary, one row per edition."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.schema import TOURNAMENT_SCHEMA


def load_tournament_summary(t: DataFrame) -> DataFrame:
    """Every column unchanged except attendance, read as a whole number.

    Attendance uses `.` as a thousands separator (`1.045.246`). A value
    holding anything but digits and dots, or no digit at all, becomes null.
    """
    att = F.col("attendance")
    digits = F.regexp_replace(att, r"\.", "")
    ok = att.rlike(r"^[0-9.]*[0-9][0-9.]*\z")
    names = [f.name for f in TOURNAMENT_SCHEMA.fields if f.name != "attendance"]
    return t.select(*names, F.when(ok, digits.try_cast("bigint")).alias("attendance"))


LOAD_TOURNAMENT_SUMMARY_SQL = """
SELECT year, host, winner, runner_up, third, fourth, goals, teams, matches,
       CASE WHEN regexp_full_match(attendance, '[0-9.]*[0-9][0-9.]*')
            THEN try_cast(replace(attendance, '.', '') AS BIGINT) END AS attendance
FROM tournaments
"""
