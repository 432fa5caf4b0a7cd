"""The report job's questions, each as a job over a tables folder."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import questions as q
from touchline.sinks import reports as rp
from touchline.sinks.storage import new_folder, shared_dir
from touchline.sinks.targets import append
from touchline.sources.tables import read_appearances, read_lines


def _deliver(
    name: str, result: DataFrame, target: str | None, fmt: str, console: bool,
    text: Callable[[DataFrame], DataFrame] | None = None, json_heading: str | None = None, stored: bool = True,
) -> DataFrame:
    """Compute a result once, append it to its target, print it, and return it as written.

    The target is `target`, or the folder `answers/<name>` in the shared folder. The
    report goes to text files in a folder beside it, ending in `_printed`: text lines, JSON
    lines, or both. `console` also prints them. An append keeps what the target held, and
    an empty result adds nothing.
    """
    spark = result.sparkSession
    target = target or f"{shared_dir(spark)}/touchline/answers/{name}"
    folder = new_folder(spark, "answer-rows")
    result.write.parquet(folder)
    result = spark.read.schema(result.schema).parquet(folder)
    if stored:
        append(result, target, fmt)
    reports = [(text(result), None)] if text else []
    reports += [(rp.json_lines(name, result), json_heading)] if json_heading else []
    for report, heading in reports:
        report.select(report.columns[-1]).write.mode("append").text(f"{target}_printed")
        if console:
            rp.print_report(report, heading)
    return result


def line_count(
    spark: SparkSession, tables_dir: str, target: str | None = None, fmt: str = "json", console: bool = False
) -> DataFrame:
    """Number of raw landing lines, every line included; stored and printed."""
    result = q.line_count(read_lines(spark, tables_dir))
    return _deliver("line_count", result, target, fmt, console, rp.line_count_text)


def player_match_counts(
    spark: SparkSession, tables_dir: str, players: Iterable[str] = ("MESSI", "RIVALDO"), console: bool = False
) -> DataFrame:
    """Rows per named player, zero when absent; printed (never stored)."""
    result = q.player_match_counts(read_appearances(spark, tables_dir), players)
    return _deliver("player_match_counts", result, None, "json", console, rp.player_match_counts_text, stored=False)


def team_match_counts(
    spark: SparkSession, tables_dir: str, team: str = "TUR", target: str | None = None, fmt: str = "json",
    console: bool = False,
) -> DataFrame:
    """Rows per player name within one team; stored and printed."""
    result = q.team_match_counts(read_appearances(spark, tables_dir), team)
    return _deliver("team_match_counts", result, target, fmt, console, rp.team_match_counts_text)


def player_goal_events(
    spark: SparkSession, tables_dir: str, player: str = "MESSI", target: str | None = None, fmt: str = "json",
    console: bool = False,
) -> DataFrame:
    """One player's event strings that contain a goal marker; stored and printed."""
    result = q.player_goal_events(read_appearances(spark, tables_dir), player)
    return _deliver(
        "player_goal_events", result, target, fmt, console, lambda rows: rp.player_goal_events_text(rows, player),
        rp.JSON_HEADINGS["player_goal_events"].format(player=player),
    )


def team_scorers(
    spark: SparkSession, tables_dir: str, team: str = "BRA", target: str | None = None, fmt: str = "json",
    console: bool = False,
) -> DataFrame:
    """Goal rows per player of one team; stored and printed as JSON."""
    result = q.team_scorers(read_appearances(spark, tables_dir), team)
    return _deliver("team_scorers", result, target, fmt, console, None, rp.JSON_HEADINGS["team_scorers"].format(team=team))


def exact_goal_matches(
    spark: SparkSession, tables_dir: str, n: int = 3, target: str | None = None, fmt: str = "json",
    console: bool = False,
) -> DataFrame:
    """Rows whose event holds exactly n goal markers; stored and printed."""
    result = q.exact_goal_matches(read_appearances(spark, tables_dir), n)
    return _deliver(
        "exact_goal_matches", result, target, fmt, console, lambda rows: rp.exact_goal_matches_text(rows, n),
        rp.JSON_HEADINGS["exact_goal_matches"].format(n=n),
    )


def earliest_goals(
    spark: SparkSession, tables_dir: str, k: int = 10, target: str | None = None, fmt: str = "json",
    console: bool = False,
) -> DataFrame:
    """The k goal rows with the smallest minute key; stored and printed as JSON."""
    result = q.earliest_goals(read_appearances(spark, tables_dir), k)
    return _deliver("earliest_goals", result, target, fmt, console, None, rp.JSON_HEADINGS["earliest_goals"].format(k=k))


def goals_by_minute_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All goal rows sorted by minute key."""
    return q.goals_by_minute_order(read_appearances(spark, tables_dir))


def team_rows(spark: SparkSession, tables_dir: str, team: str = "TUR") -> DataFrame:
    """All rows of one team."""
    return q.team_rows(read_appearances(spark, tables_dir), team)


def player_rows(spark: SparkSession, tables_dir: str, player: str = "MESSI") -> DataFrame:
    """All rows of one player name."""
    return q.player_rows(read_appearances(spark, tables_dir), player)


def goal_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All rows containing a goal marker."""
    return q.goal_rows(read_appearances(spark, tables_dir))


def event_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row with its goal flag, goal-marker count and minute key."""
    return q.event_keys(read_appearances(spark, tables_dir))


def player_match_lists(spark: SparkSession, tables_dir: str, team: str = "TUR") -> DataFrame:
    """Match ids per player of one team."""
    return q.player_match_lists(read_appearances(spark, tables_dir), team)
