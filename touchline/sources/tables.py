"""Table readers. A tables folder holds one Parquet dataset per table, `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from touchline.schema import TOURNAMENT_SCHEMA


def table_path(tables_dir: str, name: str) -> str:
    """Location of table `name` inside a tables folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_appearances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The parsed appearance store: nine string columns, nulls allowed."""
    return spark.read.parquet(table_path(tables_dir, "appearances"))


def read_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw landing lines: line_id, file_name, line_no, loaded_at, line."""
    return spark.read.parquet(table_path(tables_dir, "appearance_lines"))


def read_tournaments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tournament summary, one row per edition, read with its declared schema."""
    return spark.read.schema(TOURNAMENT_SCHEMA).parquet(table_path(tables_dir, "tournaments"))
