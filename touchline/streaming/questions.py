"""Running answers over the landing-line stream, kept as per-batch snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from touchline.operators import questions as q
from touchline.sources.lines import parse_lines, split_valid_lines
from touchline.streaming.snapshots import SnapshotWriter, latest_snapshot


def _valid_rows(lines: DataFrame) -> DataFrame:
    valid, _ = split_valid_lines(lines)
    return parse_lines(valid)


def _start_complete(result: DataFrame, target: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Run a streaming aggregate in complete mode, snapshotting it after every batch."""
    return (
        result.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(SnapshotWriter(target))
        .trigger(**trigger)
        .start()
    )


def start_line_count(lines: DataFrame, target: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Running count of every landed line, short lines included."""
    return _start_complete(q.line_count(lines), target, checkpoint, trigger or {"processingTime": "1 minute"})


def start_team_match_counts(
    lines: DataFrame, target: str, checkpoint: str, team: str = "TUR", trigger: dict | None = None
) -> StreamingQuery:
    """Running rows per player of one team over the valid lines."""
    result = q.team_match_counts(_valid_rows(lines), team)
    return _start_complete(result, target, checkpoint, trigger or {"processingTime": "1 minute"})


def start_team_scorers(
    lines: DataFrame, target: str, checkpoint: str, team: str = "BRA", trigger: dict | None = None
) -> StreamingQuery:
    """Running goal rows per player of one team over the valid lines."""
    result = q.team_scorers(_valid_rows(lines), team)
    return _start_complete(result, target, checkpoint, trigger or {"processingTime": "1 minute"})


def start_earliest_goals(
    lines: DataFrame, target: str, checkpoint: str, k: int = 10, trigger: dict | None = None
) -> StreamingQuery:
    """Running k earliest goal rows.

    Each micro-batch takes its own top k (a distributed top-k over the batch),
    merges it with the snapshot of the previous batch (k rows) and writes the
    new top k as its snapshot. A re-executed batch starts again from the
    previous batch's snapshot, so it cannot count its rows twice.
    """
    goal_rows = _valid_rows(lines).filter(F.col("event").contains("G"))
    snapshots = SnapshotWriter(target)

    def merge(batch: DataFrame, batch_id: int) -> None:
        best = q.earliest_goals(batch, k)
        previous = latest_snapshot(batch.sparkSession, target, best.schema, before=batch_id)
        merged = best if previous is None else best.unionByName(previous)
        order = [F.col(c).asc_nulls_first() for c in ("Minute", "PlayerName", "Team", "Event")]
        snapshots(merged.orderBy(*order).limit(k), batch_id)

    return (
        goal_rows.writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(merge)
        .trigger(**(trigger or {"processingTime": "1 minute"}))
        .start()
    )


# DuckDB restatements of the final answers: the batch questions over the
# valid lines (nine or more fields) parsed by splitting at every comma.
_VALID_ROWS_SQL = """
WITH parsed AS (
  SELECT s[3] AS team, s[7] AS player_name, s[9] AS event
  FROM (SELECT string_split(line, ',') AS s FROM appearance_lines) WHERE len(s) >= 9
)
"""

STREAM_TEAM_MATCH_COUNTS_SQL = (
    _VALID_ROWS_SQL
    + "SELECT player_name AS PlayerName, count(*) AS MatchCount FROM parsed WHERE team = 'TUR' GROUP BY player_name"
)

STREAM_TEAM_SCORERS_SQL = (
    _VALID_ROWS_SQL
    + """SELECT player_name AS PlayerName, count(*) AS GoalsScored FROM parsed
WHERE team = 'BRA' AND contains(event, 'G') GROUP BY player_name"""
)

STREAM_EARLIEST_GOALS_SQL = (
    _VALID_ROWS_SQL
    + """SELECT coalesce(try_cast(regexp_replace(event, '[^0-9]', '', 'g') AS INTEGER), 2147483647) AS "Minute",
       player_name AS PlayerName, team || '' AS Team, event || '' AS "Event"
FROM parsed WHERE contains(event, 'G')
ORDER BY 1 NULLS FIRST, 2 NULLS FIRST, 3 NULLS FIRST, 4 NULLS FIRST LIMIT 10"""
)
