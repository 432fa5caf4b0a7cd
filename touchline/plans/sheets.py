"""The newest sheet of every match, and tables published from the sheets.

Landing files list whole matches. When a match is sent again, resent or corrected, the newest
file that lists it replaces the others. A store folder holds

* `landed`: every line that arrived, exactly once, with short lines in quarantine;
* `sheets`: the rows of each match's newest file;
* `files`: what the sheets have taken in of each file;
* `standings` and `player_totals`: published from the sheets.

Each step compares what it has with the step before it, so a job that stopped anywhere goes on
from there when it is started again, and only matches of changed files are worked on.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import matches as mt
from touchline.operators.cleaning import clean_appearances
from touchline.operators.ingest import KIND, TABLE_KIND
from touchline.plans.ingest import PARTITION, held_lines, ingest_batch, read_landed
from touchline.schema import APPEARANCE_COLUMNS
from touchline.sinks.storage import new_folder
from touchline.sinks.versions import VersionedTable
from touchline.sources.tables import read_lines

_SHEETS = ", ".join(["line_id bigint", *[f"{c} string" for c in APPEARANCE_COLUMNS], "file_name string"])
_FILES = "file_name string, held struct<lines: bigint, checksum: bigint>"
_STANDINGS = "RoundId string, Team string, Played bigint, Points bigint, GoalsFor bigint, GoalsAgainst bigint"
_TOTALS = "Team string, PlayerName string, Matches bigint, Goals bigint"


def sheets(spark: SparkSession, store: str) -> VersionedTable:
    """The current match sheets of a store."""
    return VersionedTable(spark, f"{store}/sheets", _SHEETS, ["match_id"])


def standings(spark: SparkSession, store: str) -> VersionedTable:
    """The published standings of a store."""
    return VersionedTable(spark, f"{store}/standings", _STANDINGS, ["RoundId", "Team"], deleted="Played = 0")


def player_totals(spark: SparkSession, store: str) -> VersionedTable:
    """The published player totals of a store."""
    return VersionedTable(spark, f"{store}/player_totals", _TOTALS, ["Team", "PlayerName"], deleted="Matches = 0")


def update_sheets(spark: SparkSession, store: str) -> None:
    """Bring the sheets up to date with all landed lines.

    A file arrives with the last of its lines, so more lines of an old file can make it the
    newest. Every match that a changed file lists is therefore decided anew, among all files
    that list it. That reads two narrow columns of the landed lines; whole rows are read only of
    the months in which the deciding files arrived.
    """
    landed, taken_in = read_landed(spark, f"{store}/landed"), VersionedTable(spark, f"{store}/files", _FILES, ["file_name"])
    files = landed.groupBy("file_name").agg(
        held_lines().alias("held"), F.max("loaded_at").alias("arrived"), F.min(PARTITION).alias("first_month"), F.max(PARTITION).alias("last_month")
    )
    before = taken_in.read().withColumnRenamed("held", "before")
    work = new_folder(spark, "changed-files")
    files.join(before, "file_name", "left").withColumn("changed", ~F.col("held").eqNullSafe(F.col("before"))).write.parquet(f"{work}/files")
    files = spark.read.parquet(f"{work}/files")
    changed = files.where("changed")
    if changed.isEmpty():
        return
    rows = landed.where(F.col(KIND) == TABLE_KIND).where(F.col("match_id").rlike(r"\A[0-9]+\z"))
    listed = rows.select("match_id", "file_name").distinct()
    touched = listed.join(changed, "file_name", "left_semi").select("match_id").distinct()
    newest = F.max_by(F.struct("file_name", "first_month", "last_month"), F.struct("arrived", "file_name")).alias("newest")
    listed.join(touched, "match_id", "left_semi").join(files, "file_name").groupBy("match_id").agg(newest).select("match_id", "newest.*").write.parquet(f"{work}/newest")
    newest = spark.read.parquet(f"{work}/newest")
    months = newest.agg(F.min("first_month"), F.max("last_month")).first()
    if months[0] is not None:
        own = rows.where(F.col(PARTITION).between(*months)).join(newest.select("match_id", "file_name"), ["match_id", "file_name"], "left_semi")
        sheets(spark, store).replace(own.groupBy(*APPEARANCE_COLUMNS, "file_name").agg(F.min_by("line_id", "line_no").alias("line_id")))
    taken_in.replace(changed.select("file_name", "held"))


def totals_of(clean: DataFrame) -> DataFrame:
    """Matches and goals (G and P) of each team and player, from cleaned rows."""
    per_match = clean.groupBy(*mt.MATCH, "team", "player_name").agg(F.sum(mt.goals_of_row()).alias("goals"))
    return per_match.groupBy(F.col("team").alias("Team"), F.col("player_name").alias("PlayerName")).agg(F.count("*").alias("Matches"), F.sum("goals").alias("Goals"))


def _publish(spark: SparkSession, store: str, table: VersionedTable, answer) -> None:
    """Bring sums over matches up to date: less what changed matches gave before, plus what they give now."""
    source = sheets(spark, store)
    since, now = table.newest(), source.newest()
    if since == now:
        return
    changed, count = source.changed_keys(since), source.changed_rows(since)
    values = [c for c in table.schema.names if c not in table.key]
    # What was never published has changed as a whole.
    rows = source.read(now).join(changed, "match_id", "left_semi") if since else source.read(now)
    change = answer(clean_appearances(rows, count))
    if since:
        gone = answer(clean_appearances(source.read(since).join(changed, "match_id", "left_semi"), count))
        change = change.unionByName(gone.select(*table.key, *[(-F.col(c)).alias(c) for c in values]))
        change = change.groupBy(*table.key).agg(*[F.sum(c).alias(c) for c in values]).where(" OR ".join(f"{c} <> 0" for c in values))
        before = table.read().select(*table.key, *[F.col(c).alias(f"_{c}") for c in values])
        new = [(F.col(c) + F.coalesce(f"_{c}", F.lit(0))).alias(c) for c in values]
        change = change.join(before, table.key, "left").select(*table.key, *new)
    table.replace(change, now)


def update_published(spark: SparkSession, store: str) -> None:
    """Bring the published tables up to date with the sheets."""
    _publish(spark, store, standings(spark, store), lambda clean: mt.round_standings(mt.results(clean)))
    _publish(spark, store, player_totals(spark, store), totals_of)


def take_in(spark: SparkSession, lines: DataFrame, store: str) -> None:
    """The whole daily job for newly arrived lines, any part of them: land, update the sheets, publish."""
    ingest_batch(spark, lines, f"{store}/landed")
    update_sheets(spark, store)
    update_published(spark, store)


def current_match_sheets(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Take in the tables folder's landing lines and return each match's newest sheet.

    Without `store` the job starts a new one. Calling again with the same one resumes it.
    """
    store = store or new_folder(spark, "match-store")
    ingest_batch(spark, read_lines(spark, tables_dir), f"{store}/landed")
    update_sheets(spark, store)
    return sheets(spark, store).read()


def daily_update(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Take in the tables folder's landing lines, publish standings and player totals, and return the latter."""
    store = store or new_folder(spark, "match-store")
    take_in(spark, read_lines(spark, tables_dir), store)
    return player_totals(spark, store).read()
