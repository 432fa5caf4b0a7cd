"""Column names and schemas of the input tables and of the question results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The nine text fields of an appearance, in the order of the raw line.
APPEARANCE_COLUMNS = (
    "round_id",
    "match_id",
    "team",
    "coach",
    "lineup",
    "shirt_number",
    "player_name",
    "position",
    "event",
)

APPEARANCE_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in APPEARANCE_COLUMNS])

LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType(), False),
        T.StructField("file_name", T.StringType(), False),
        T.StructField("line_no", T.IntegerType(), False),
        T.StructField("loaded_at", T.TimestampType(), False),
        T.StructField("line", T.StringType(), False),
    ]
)

TOURNAMENT_SCHEMA = T.StructType(
    [
        T.StructField("year", T.IntegerType(), False),
        T.StructField("host", T.StringType(), True),
        T.StructField("winner", T.StringType(), True),
        T.StructField("runner_up", T.StringType(), True),
        T.StructField("third", T.StringType(), True),
        T.StructField("fourth", T.StringType(), True),
        T.StructField("goals", T.IntegerType(), True),
        T.StructField("teams", T.IntegerType(), True),
        T.StructField("matches", T.IntegerType(), True),
        T.StructField("attendance", T.StringType(), True),
    ]
)

# A raw line needs this many comma-separated fields to become an appearance.
FIELD_COUNT = len(APPEARANCE_COLUMNS)

# Minute key given to goal rows whose digits are missing or overflow int32.
MAX_MINUTE_KEY = 2147483647

# Result schemas of the seven questions of the report job, as DDL strings.
LINE_COUNT_DDL = "lineCount bigint"
PLAYER_MATCH_COUNTS_DDL = "PlayerName string, MatchCount bigint"
TEAM_MATCH_COUNTS_DDL = "PlayerName string, MatchCount bigint"
PLAYER_GOAL_EVENTS_DDL = "PlayerName string, GoalEvent string"
TEAM_SCORERS_DDL = "PlayerName string, GoalsScored bigint"
EXACT_GOAL_MATCHES_DDL = "PlayerName string, Event string"
EARLIEST_GOALS_DDL = "Minute int, PlayerName string, Team string, Event string"


def as_schema(schema: T.StructType | str) -> T.StructType:
    """A StructType from a StructType or a DDL string."""
    return schema if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema)


def empty_frame(spark: SparkSession, schema: T.StructType | str) -> DataFrame:
    """An empty DataFrame with the schema, built in the JVM (no Python worker)."""
    fields = as_schema(schema).fields
    return spark.range(0).select(*[_typed_null(f) for f in fields])


def literal_rows(spark: SparkSession, column: str, values: list, data_type: str = "string") -> DataFrame:
    """A one-column DataFrame holding the given literal values, built in the JVM."""
    array = F.array(*[F.lit(v) for v in values]).cast(f"array<{data_type}>")
    return spark.range(1).select(F.explode(array).alias(column))


def _typed_null(field: T.StructField) -> Column:
    return F.lit(None).cast(field.dataType).alias(field.name)
